"""Fill-in-the-middle examples against a plain version, and back to the text."""

import re
from hashlib import sha256

from corpus import ODD, documents, words

from fundscope.llm.fill_middle import rearrange_middle, restore_texts


def _plain_version(doc, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha256(f"1:{doc}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_version_and_come_back(spark):
    # Made up for the tests: sentinels, parts of sentinels, letters of other scripts and combined marks.
    odd = ["<P>", "a<S>b", "<M", "<", ">", "<P<S<M>", "S><P", "ſKKé́漢字 x1y2", "\x00\n\n", "\U0001f600" * 3]
    texts = ODD + odd * 8 + [" ".join(words(30, i)) + "<" * (i % 3) for i in range(200)]
    made = restore_texts(rearrange_middle(documents(spark, texts).repartition(3))).collect()
    assert len(made) == len(texts)
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_version(r.doc_id, texts[r.doc_id])
        assert r.text == (texts[r.doc_id] or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_repeated_and_missing_ids_and_other_columns(spark):
    rows = [(None, "one two", "x"), (4, "one two", "x"), (4, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, output string")
    made = restore_texts(rearrange_middle(docs)).collect()
    assert len(made) == 3 and all(r.text == "one two" for r in made)
    assert len({r.output for r in made if r.doc_id == 4}) == 1
    assert rearrange_middle(docs.limit(0)).count() == 0
