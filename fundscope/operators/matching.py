"""Matching differently spelled names of one body, learned from names that share a tax code.

Most variants differ in how the kind of body is written ('MUNICIPALITY OF X', 'TOWN OF X'), few in the part
that tells bodies apart.  Names with a common tax code show which words vary; these form a name's `wording`, the others
its `core`.  Names with equal cores, or cores a typing error apart, are compared by how often the same
difference stood between names of one body and how often between names of two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.keys import name_key, name_words
from fundscope.functions.lineage import cut_lineage
from fundscope.functions.money import ratio
from fundscope.operators.graph import connected_components

HELD_OUT_BELOW = 51  # of 256: a code whose MD5 begins with a byte below this is never learned from


def held_out(code: Column) -> Column:
    return F.conv(F.substring(F.md5(code), 1, 2), 16, 10).cast("int") < HELD_OUT_BELOW


def subject_names(*subjects: DataFrame) -> DataFrame:
    """name_key, words and `codes` (the distinct tax codes recorded with it) of every name in the subject tables."""
    rows = None
    for table in subjects:
        part = table.select("subject_name", F.nullif(F.trim("tax_code"), F.lit("")).alias("code")).distinct()
        rows = part if rows is None else rows.unionByName(part)
    names = (rows.select(name_key("subject_name").alias("name_key"), "code").filter("name_key != ''")
             .groupBy("name_key").agg(F.array_sort(F.collect_set("code")).alias("codes")))
    return names.withColumn("words", name_words("name_key"))


def _learnable(codes) -> Column:
    return F.filter(codes, lambda c: ~held_out(c))


def varying_words(names: DataFrame, least_codes: int = 2, least_share: float = 0.1) -> DataFrame:
    """The words that come and go between the names of one tax code, in at least so many codes and so often."""
    rows = names.select(F.explode(_learnable("codes")).alias("code"), "words")
    several = rows.groupBy("code").agg(F.count("*").alias("n_names")).filter("n_names > 1")
    present = (rows.select("code", F.explode("words").alias("word")).groupBy("code", "word").agg(F.count("*").alias("n"))
               .join(several, "code"))
    return (present.groupBy("word").agg(F.count_if(F.col("n") < F.col("n_names")).alias("varies"), F.count("*").alias("seen"))
            .filter((F.col("varies") >= least_codes) & (F.col("varies") >= least_share * F.col("seen"))).select("word"))


def name_forms(names: DataFrame, varying: DataFrame) -> DataFrame:
    """name_key, codes, core and wording of every name; a name of varying words only is all core."""
    word = names.select("name_key", F.explode_outer("words").alias("word")).join(
        varying.withColumn("varying", F.lit(True)), "word", "left")
    parts = word.groupBy("name_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("varying").isNull(), F.col("word")))).alias("core"),
        F.array_sort(F.collect_list(F.when(F.col("varying"), F.col("word")))).alias("wording"))
    bare = F.size("core") == 0
    return names.join(parts, "name_key").select(
        "name_key", "codes", F.array_join(F.when(bare, F.col("wording")).otherwise(F.col("core")), " ").alias("core"),
        F.when(bare, F.array().cast("array<string>")).otherwise(F.col("wording")).alias("wording"))


def _form_pairs(forms: DataFrame) -> DataFrame:
    """Pairs of forms that may be one body, each with the `difference` between them.

    Forms with one core differ in wording.  Forms with one wording may differ in their core by a letter missing, added,
    changed or swapped with its neighbour: then removing one letter from each, or from one, gives the same text.
    Both kinds of blocks are small whatever the input: wordings are a short learned list, and few texts are one letter apart.
    """
    sides = lambda keys: [forms.select(*keys, *(F.col(c).alias(f"{c}_{n}") for c in ("form", "codes", "core", "wording") if c not in keys))
                          for n in (1, 2)]
    a, b = sides(["core"])
    only = lambda x, y: F.array_join(F.array_except(x, y), " ")
    ends = F.array_sort(F.array(only("wording_1", "wording_2"), only("wording_2", "wording_1")))
    worded = a.join(b, "core").filter("form_1 < form_2").select(
        "form_1", "form_2", "codes_1", "codes_2", F.concat_ws("|", ends).alias("difference"))
    letters = F.sequence(F.lit(0), F.length("core"))
    cut = F.transform(letters, lambda i: F.concat(F.substring("core", F.lit(1), i), F.substring("core", i + 2, F.length("core"))))
    short = forms.filter(F.length("core") > 3).withColumn("_cut", F.explode(F.array_distinct(cut)))
    a, b = (short.select("wording", "_cut", *(F.col(c).alias(f"{c}_{n}") for c in ("form", "codes", "core"))) for n in (1, 2))
    typed = (a.join(b, ["wording", "_cut"]).filter("form_1 < form_2").dropDuplicates(["form_1", "form_2"])
             .select("form_1", "form_2", "codes_1", "codes_2",
                     F.concat(F.lit("letter in "), F.least(F.length("core_1") / 8, F.lit(3)).cast("int").cast("string")).alias("difference")))
    return worded.unionByName(typed)


def match_names(names: DataFrame, least: float = 0.5, doubt: float = 1.0) -> DataFrame:
    """name_key, codes and `body`, the smallest name key of the names matched as one body.

    Takes the names of `subject_names`.  A difference counts as spelling if the share of pairs with a common tax code
    among all learnable pairs that differ so, with `doubt` pairs against it added, is at least `least`.
    """
    named = cut_lineage(name_forms(names, varying_words(names)))
    forms = cut_lineage(named.groupBy("core", "wording").agg(
        F.min("name_key").alias("form"), F.array_distinct(F.flatten(F.collect_list("codes"))).alias("codes")))
    pairs = cut_lineage(_form_pairs(forms).select(
        "form_1", "form_2", "difference", _learnable("codes_1").alias("codes_1"), _learnable("codes_2").alias("codes_2")))
    known = pairs.filter((F.size("codes_1") > 0) & (F.size("codes_2") > 0))
    spelling = known.groupBy("difference").agg(
        F.count_if(F.arrays_overlap("codes_1", "codes_2")).alias("same"), F.count("*").alias("n")).filter(
        F.col("same") >= least * (F.col("n") + doubt))
    links = pairs.join(spelling, "difference", "left_semi").select(F.col("form_1").alias("src"), F.col("form_2").alias("dst"))
    bodies = connected_components(forms.select(F.col("form").alias("node_id")), links).select(
        F.col("node_id").alias("form"), F.col("component").alias("body"))
    return (named.join(forms.select("core", "wording", "form"), ["core", "wording"]).join(bodies, "form")
            .select("name_key", "codes", "body"))


def matching_quality(matched: DataFrame) -> DataFrame:
    """Precision and recall over the pairs of names all of whose tax codes were held out from learning.

    A pair is true if the two names share a code.  One row: n_matched, n_true, n_both, precision and recall.
    """
    rows = matched.filter((F.size("codes") > 0) & (F.size(_learnable("codes")) == 0))
    together = rows.groupBy("body").count().agg(
        F.coalesce(F.sum(F.col("count") * (F.col("count") - 1) / 2), F.lit(0)).cast("long").alias("n_matched"))
    a, b = (rows.select(F.explode("codes").alias("code"), F.col("name_key").alias(f"name_{n}"), F.col("body").alias(f"body_{n}"))
            for n in (1, 2))
    true = a.join(b, "code").filter("name_1 < name_2").dropDuplicates(["name_1", "name_2"]).agg(
        F.count("*").alias("n_true"), F.count_if(F.col("body_1") == F.col("body_2")).alias("n_both"))
    return (together.join(true, F.lit(True)).withColumn("precision", ratio("n_both", "n_matched"))
            .withColumn("recall", ratio("n_both", "n_true")))
