"""Small tables that the corpus tests build."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed=0, letters="abcdefghijklmnop"):
    """`n` words made up for the tests."""
    r = random.Random(seed)
    return ["".join(r.choice(letters) for _ in range(r.randint(2, 9))) for _ in range(n)]


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, len(t) if t else None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# Made up for the tests: null, empty, blank, one word, repeats, odd spaces and a very long text.
ODD = [None, "", " \n\t ", "one", "same same same", "same same same", "tab\tand\x0bfeed\r\nend ", "été ÉTÉ 漢字 \U0001f600",
       " ".join(words(30_000, 5)), "a b"]
