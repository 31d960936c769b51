"""Source mixing, web archives, page texts and the whole pipeline."""

import hashlib
import sys
from pathlib import Path

import pytest
from corpus import ODD, documents, words
from pyspark.sql import functions as F

from fundscope.llm import html_text, mixing, warc

sys.path.insert(0, str(Path(__file__).parents[2]))  # for corpus_pipeline
PAGES = "page_id long, url string, html string"


def test_targets_share_by_weight_up_to_three_times(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500), ("e", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a (weight 5) is full at 30; the rest, 2480, goes to b, c and null by weight 2, 1 and 2, as e has nothing.
    assert got["a"] == 30 and got["e"] == 0
    assert [got["b"], got["c"], got[None]] == pytest.approx([992, 496, 992])


def test_sources_that_tie_share_everything(spark):
    sizes = spark.createDataFrame([(f"s{i:02}", 80) for i in range(24)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert [got[f"s{i:02}"] for i in range(24)] == pytest.approx([150, 60, 30] * 8)


def test_small_sources_give_near_their_targets(spark):
    docs = documents(spark, [" ".join(words(8, i)) for i in range(240)], sources=[f"s{i % 24:02}" for i in range(240)])
    taken = mixing.mixed_pieces(docs).groupBy("source").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 2 for r in taken.collect())


def test_shards_hold_what_was_drawn_for_them(spark):
    targets = spark.createDataFrame([("a", 128_000, 64_000.0), ("b", 64_000, 128_000.0)], "source string, source_size long, target double")
    slots = mixing.mixed_slots(targets, shard=100)
    counts = {(r.shard, r.source): r["count"] for r in slots.groupBy("shard", "source").count().collect()}
    drawn = [counts.get((s, "a"), 0) for s in range(15)]
    assert sum(drawn) == 500 and all(counts[s, "b"] == 100 - drawn[s] for s in range(15)) and 15 < min(drawn) < max(drawn) < 52
    assert slots.groupBy("source", "block").count().agg(F.max("count")).first()[0] == 2


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = documents(spark, [*ODD, *(" ".join(words(90, i)) for i in range(120))], sources=["ab"[i % 2] for i in range(len(ODD) + 120)])
    take = lambda: sorted(tuple(r) for r in mixing.mixed_pieces(docs).groupBy("doc_id", "source", "size", "target").agg(
        F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0))).collect())
    rows = take()
    assert rows == take() and len(rows) == len(ODD) + 120
    assert all(taken <= 3 * size for _, _, size, _, taken in rows)
    for source in "ab":
        own = [r for r in rows if r[1] == source]
        assert sum(r[4] for r in own) == pytest.approx(own[0][3], rel=0.03)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(r[4] for r in rows)


def test_mix_holds_when_the_input_is_split_anew(spark, scratch):
    documents(spark, [" ".join(words(90, i)) for i in range(60)], sources=["ab"[i % 2] for i in range(60)]).repartition(12).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    expected = sorted(tuple(r) for r in mixing.mixed_documents(docs).collect())
    mixed = mixing.mixed_documents(docs)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert sorted(tuple(r) for r in mixed.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_archives_return_what_was_written(spark):
    # Made-up pages: equal long ones, equal short ones, null and empty.
    html = ["<p>" + "long " * 40, "short", "<p>" + "long " * 40, "short", None, "", "é" * 60, "<p>" + "long " * 40]
    pages = spark.createDataFrame([(i, "http://x.example/ a", h) for i, h in enumerate(html)], PAGES)
    archives = warc.write_archives(warc.find_revisits(pages), archive_bytes=1500)
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(archives).collect()}
    assert sorted(rows) == list(range(len(html))) and not any(r.error for r in rows.values())
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert rows[i].refers_to == ("urn:page:0" if i in (2, 7) else None)
        assert i in (2, 7) or bytes(rows[i].payload) == body


def test_damaged_archive_gives_an_error_row(spark):
    pages = spark.createDataFrame([(i, "u", " ".join(words(300, i))) for i in range(40)], PAGES).coalesce(1)
    whole = bytes(warc.write_archives(warc.find_revisits(pages).coalesce(1)).first().content)
    assert len(list(warc.frames(whole))) == 40 and whole[:4] == b"\x5d\x2a\x4d\x18"
    cut = spark.createDataFrame([("cut", bytearray(whole[:-20])), ("none", None)], "path string, content binary")
    rows = warc.read_archives(cut).orderBy("record").collect()
    assert len(rows) == 40 and rows[-1].error and not any(r.error for r in rows[:-1])
    with pytest.raises(ValueError):
        warc.parse_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")


@pytest.mark.parametrize("html,text", [
    (None, ""), ("<p>a<p>b", "a\n\nb"), ("x<script>no</script> <b hidden>no</b>y", "x y"),
    ("<ul><li>a<li>b</ul>", "- a\n- b"), ("<table><tr><td>a<td>b<tr><td>ccc<td>d</table>", "a    b\nccc  d"),
    ("<head><title>T</title><h1>Hello</h1><p>text", "Hello\n\ntext"), ("<head>\n<meta charset=x><title>T</title>\nHello <b>you</b>", "Hello you"),
    ("<head><style>p {}</style><noscript>no</noscript></head><body>a", "a"),
    ("<ul>Intro<li>a</li>more</ul>", "Intro\n- a\nmore"), ("<ol> <li>a</li> x <li>b</ol>", "1. a\nx\n2. b"),
    ("<table>Note<tr><td>x</table>", "Note\nx"), ("<table><caption>c</caption><tbody>one<tr>two<td>x</td> </tr></table>", "one\ntwo\nc\nx"),
    ("<table><tr><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
    ("<dialog>no</dialog><details><summary>s</summary>no</details><details open>yes</details>", "s\nyes"),
    ("<textarea>t</textarea><select><option>a<option selected>b</select> <select><option>c<option>d</select>", "t b c"),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</div>", "yes"), ("s<b>p</b>lit", "split"),
    ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "- a\n  - b\n  - c\n- d"),
    ("<div style='display: none'>no</div>a<br>b &amp; c", "a\nb & c"), ("<pre>a\n  b</pre>", "a\n  b"),
])
def test_page_text(html, text):
    assert html_text.page_text(html) == text


def test_deep_nesting_keeps_text_and_layout():
    for tags in ("<div>", "<ul><li>", "<table><tr><td>", "<pre><b>"):
        assert tags == "<pre><b>" or page_lines(tags * 3000 + "s<i>p</i>lit<p>end")[-1] == "end"
        assert "split" in html_text.page_text(tags * 3000 + "s<i>p</i>lit<p>end")


def page_lines(html):
    return [line.strip(" -") for line in html_text.page_text(html).split("\n") if line.strip(" -")]


def test_text_stays_near_the_size_of_its_page():
    row = "<tr><td>a<td>b<td>c"
    for cell in ("x" * 50_000, "x y " * 10_000):
        page = "<table>" + row * 5000 + f"<tr><td>{cell}" * 3 + row * 5000
        assert len(html_text.page_text(page)) < len(page)
    nested = "".join(f"<ul><li>{i}" for i in range(5000))
    assert len(html_text.page_text(nested)) < 10 * len(nested)


def test_pipeline_runs_all_stages(spark, scratch):
    import corpus_pipeline
    texts = [" ".join(words(150, i)) for i in range(40)]
    documents(spark, [*ODD, *texts, texts[0]], ["xa"] * (len(ODD) + 41), ["s"] * (len(ODD) + 41)).write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.filter(F.col("doc_id") == len(ODD)).count() and not got.filter(F.col("doc_id") == len(ODD) + 40).count()


def test_stages_keep_columns_whose_names_they_use_themselves(spark):
    import corpus_pipeline
    names = ["row", "score", "lang_pred", "spans", "n_removed", "_taken", "size", "kept", "text_"]
    docs = documents(spark, [*ODD, *(" ".join(words(90, i)) for i in range(30))], ["xa"] * (len(ODD) + 30), ["s"] * (len(ODD) + 30))
    docs = docs.select("*", *(F.concat(F.lit(c), "doc_id").alias(c) for c in names))
    docs = docs.unionByName(docs.filter(F.col("doc_id") == len(ODD)))  # one row twice
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        rows = docs.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)
        docs = spark.createDataFrame(rows, docs.schema)
    assert corpus_pipeline.pack_sequences(spark, docs, "").filter("piece = 0").count() == len(rows)
