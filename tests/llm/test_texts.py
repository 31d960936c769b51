"""Language, toxicity, quality and packing on small made-up tables."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import ODD, documents, words

from fundscope.llm import language_id, packing, quality, toxicity

LANGS = {"xa": "abcdefgh", "xb": "mnopqrst"}


def test_languages_apart_and_odd_texts_defined(spark):
    texts = [" ".join(words(60, i, LANGS[lang])) for i in range(80) for lang in LANGS]
    learn = documents(spark, texts, ["xa", "xb"] * 80)
    found = {r.doc_id: r for r in language_id.identify(documents(spark, [*ODD, *texts[:20]]).select("doc_id", "text"), learn).collect()}
    assert [found[len(ODD) + i].lang_pred for i in range(20)] == ["xa", "xb"] * 10
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].rejected for i in (0, 1, 2))
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == len(ODD) + 20


def test_no_labelled_text_gives_no_language(spark):
    found = language_id.identify(documents(spark, ["word"]).select("doc_id", "text"), documents(spark, [])).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)]


def test_naming_a_group_is_not_toxic(spark):
    # Made-up training texts in which insults often meet one group's name.
    rows = [(f"the muslim man {w} is an idiot", 1) for w in words(60, 1)]
    rows += [(f"the man {w} reads a book", 0) for w in words(120, 2)] + [(f"a {w} christian reads", 0) for w in words(60, 3)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    docs = documents(spark, ["a muslim reads a book", "what an idiot", None, ""]).select("doc_id", "text")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labelled).collect()}
    plain = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labelled, groups=[]).collect()}
    assert score[0] < 0.5 < score[1] and score[0] < plain[0]
    assert score[2] == score[3] < 0.5


def test_letters_of_all_planes_count_and_symbols_do_not(spark):
    learn = documents(spark, [" ".join(words(60, i)) for i in range(60)], ["xa"] * 60)
    england = "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"  # a flag made of tag characters
    docs = documents(spark, [england, "\U00020000", "\U00010000\U0001d400"]).select("doc_id", "text")
    assert {r.doc_id: r.letters > 0 for r in language_id.identify(docs, learn).collect()} == {0: False, 1: True, 2: True}


def test_swapped_copies_stay_in_proportion_to_the_text():
    terms = {t: ["women", "men"] for t in ("women", "men")}
    pattern = re.compile(r"\b(women|men)\b")
    assert toxicity._swaps("so men read. none", terms, pattern) == [("so men read", "so women read")]
    long = " ".join(["some women and men met"] * 50_000)  # one sentence of over a megabyte
    pairs = toxicity._swaps(long, terms, pattern)
    assert len(pairs) == 2 and sum(len(s) for p in pairs for s in p) < 4000
    assert all(set(s.split()) <= {"some", "women", "and", "men", "met"} for p in pairs for s in p)


def _statistics(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    count = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    again = {j for i in range(len(w) - 4) if count[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(again)


def test_statistics_match_plain_python(spark):
    texts = [*ODD, "a b c d e f a b c d e x", "l 1\nl 1\n\n \nl 1", "x\nx", "<#>$ & |"]
    found = {r.doc_id: tuple(r)[3:] for r in quality.text_statistics(documents(spark, texts)).collect()}
    assert found == {i: _statistics(t) for i, t in enumerate(texts)}


def test_outliers_go_and_usual_texts_stay(spark):
    # Made-up texts; the last five are stuffed with symbols.
    texts = [" ".join(words(40 + i, i)) for i in range(200)] + [" ".join(w + "$$#" for w in words(60, i)) for i in range(5)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    assert all(kept[i] for i in range(200)) and not any(kept[i] for i in range(200, 205))
    assert quality.quality_verdicts(documents(spark, [])).count() == 0


def test_outliers_of_small_sources_go(spark):
    # Made-up texts of one language: 200 of a large source, then 8 of a small one, the last three stuffed with symbols.
    texts = [" ".join(words(40 + i % 150, i)) for i in range(205)] + [" ".join(w + "$$#" for w in words(60, i)) for i in range(3)]
    docs = documents(spark, texts, ["xa"] * 208, ["large"] * 200 + ["small"] * 8)
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert [i for i in range(208) if not rows[i].kept] == [205, 206, 207] and all(r.distance is not None for r in rows.values())


def test_packed_pieces_are_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    home = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(home, "byte_bpe_50k.json"))
    texts = [*ODD, "a <|endoftext|> b"]
    rows = packing.pack_documents(documents(spark, texts), os.path.join(home, "byte_bpe_50k.tiktoken"), length=64).collect()
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [*reference.encode(t or "", add_special_tokens=False).ids, 0]
        assert [x for r in own for x in r.ids] == ids
        assert len(own) == -(-len(ids) // 64) and all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for s in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 64


def test_long_white_space_keeps_the_tokenizers_ids():
    from tokenizers import Tokenizer
    home, special = os.environ["TOKENIZER_DIR"], {"<|endoftext|>": 50256}
    reference = Tokenizer.from_file(os.path.join(home, "byte_bpe_50k.json"))
    with open(os.path.join(home, "byte_bpe_50k.tiktoken"), "rb") as f:
        encoder = packing._encoder(f.read(), special)
    long = " " * 25_000
    for text in (long, f"a{long}b", f"a{long}\nb \n{long}!", f"a\n{long}<|endoftext|>{long}\u00a0\u3000b", "\t \n" * 9000 + "1", " " * 2_000_000 + "x"):
        assert packing.token_ids(encoder, text, special) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length,most,pieces", [(1, 4, [(0, 1)]), (4, 4, [(0, 4)]), (9, 4, [(0, 1), (1, 4), (5, 4)])])
def test_only_the_first_piece_is_short(length, most, pieces):
    assert packing.cut(length, most) == pieces
