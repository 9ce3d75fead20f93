"""Phrases against counts of every phrase of every text."""

import random
import re
from collections import Counter

from fxlake.llm import collocations

SCHEMA = "text string, lang string"


def expected(rows, least, top):
    seen, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            sizes[lang] += len(words)
            seen.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in seen.items() if a >= least and len(key[1]) > 1}
    result = []
    for (lang, words), a in found.items():
        inside = any(other == lang and len(longer) > len(words) and more >= a and
                     any(longer[i:i + len(words)] == words for i in range(len(longer)))
                     for (other, longer), more in found.items())
        if not inside:
            cuts = [(1000 * a * sizes[lang] // (seen[lang, words[:k]] * seen[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            result.append((lang, " ".join(words), a, seen[lang, words[:k]], seen[lang, words[k:]], sizes[lang], score))
    ranked = []
    for lang in sorted({r[0] for r in result}):
        mine = sorted((r for r in result if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(mine[:top])]
    return ranked


def found(spark, rows, least, top):
    result = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least, top)
    return sorted(tuple(r) for r in result.collect())


def test_phrases_equal_those_of_all_counts(spark):
    # Made up: few words in random order, so that many phrases repeat, with odd marks, white space and languages.
    draw = random.Random(3)
    words = ["New", "york", "city", "é", "hall", "a", "in", "x y", "\x00", "the"]
    marks = [" ", " ", " ", " ", "\t", ". ", ",", "\n", "  ", "\r\n", "!?"]
    rows = [("".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(40))), draw.choice(["en", "fr", "", None]))
            for _ in range(300)]
    rows += [("new york city hall in", "en")] * 40 + [(None, "en"), ("", None), (" . ", "de"), ("aa " * 500, "de")]
    assert found(spark, rows, 8, 50) == expected(rows, 8, 50)


def test_long_texts_are_cut_between_pieces():
    text = ("one two three.\n" * 20 + "word " * 60 + "end. last words") * 3
    parts = list(collocations.stretches([text, None, "", text], 100))
    pieces = sorted(p.split() for part in parts for p in part.split(b"\n") if p.split())
    assert pieces == sorted([p.encode().split() for p in re.split("[.\n]", text) if p.split()] * 2)
    assert max(map(len, parts)) < 400


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 10**13 + 7, 10**15 + 9, 3 * 10**13 + 1, 2 * 10**13 + 3
    row = spark.range(1).selectExpr(f"{a}L AS a", f"{n}L AS n", f"{left}L AS l", f"{right}L AS r")
    assert row.select(collocations.score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)


def test_without_frequent_phrases_there_are_no_rows(spark):
    assert found(spark, [], 1, 5) == []
    assert found(spark, [("one two", "en")], 2, 5) == []
