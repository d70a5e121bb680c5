from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roastery.llm import language
from tests.llm.conftest import prose


def test_held_out_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    out = language.held_out(F.col("doc_id"))
    profiles = language.learn_profiles(docs.where(~out))
    assert profiles.languages == ["de", "en", "es", "fr"]
    found = language.identify_languages(docs.where(out), profiles).join(docs.select("doc_id", "lang"), "doc_id").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in found)
    assert len(found) > 200 and right >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts_have_a_defined_language(spark, odd_docs):
    rows = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "x", None)], "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(rows)
    assert profiles.languages == ["de", "en"]
    found = {r["doc_id"]: r for r in language.identify_languages(odd_docs, profiles).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {0, 1, 2}
    assert found[0]["score"] == 0
    assert profiles.predict(b"die katze")[0] == "de"
    assert language.identify_languages(odd_docs.limit(0), profiles).count() == 0


def test_nothing_learned_predicts_nothing(spark, odd_docs):
    profiles = language.learn_profiles(odd_docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(odd_docs, profiles).collect()} == {"und"}


def test_grams_count_letters_with_one_space_around():
    def spelled(gram: int) -> str:
        return "".join(chr(p) for p in (gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF) if p)

    assert sorted(map(spelled, language.grams(b"Ab, 9"))) == sorted(["a", "b", " a", "ab", "b ", " ab", "ab "])


def test_nearest_profile_by_plain_distance_among_many_languages(spark):
    # Made-up languages: each has words of its own alphabet of six letters.
    def text(k: int, seed: int) -> str:
        draw = random.Random(k)
        letters, draw = draw.sample("abcdefghijklmnopqrstuvwxyz", 6), random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(60))

    rows = [(text(k, 1000 * k + i), f"l{k:03}") for k in range(600) for i in range(2)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"), size=50)
    assert profiles.languages == sorted({lang for _, lang in rows})

    def ranked(texts: list[str]) -> list[int]:
        counts = Counter(g for t in texts for g in language.grams(t.encode()).tolist())
        return sorted(counts, key=lambda g: (-counts[g], g))[:50]

    plain = {f"l{k:03}": ranked([t for t, _ in rows[2 * k : 2 * k + 2]]) for k in range(600)}
    for k in range(0, 600, 40):
        asked = text(k, -k - 1)
        own = ranked([asked])
        apart = {lang: sum(abs(p.index(g) - i) if g in p else 50 for i, g in enumerate(own)) for lang, p in plain.items()}
        best = min(apart, key=lambda lang: (apart[lang], lang))
        assert profiles.predict(asked.encode()) == (best, pytest.approx(1 - apart[best] / (50 * len(own))))


def test_copies_of_a_text_do_not_crowd_out_the_others(spark):
    texts = [f"{prose(i, 30)} w{'x' * i}" for i in range(20)]
    rows = [(t, "aa") for t in texts] + [(texts[0], "aa")] * 2000 + [("der hund und die katze", "de")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    learned, single = (language.learn_profiles(d, rows_per_language=25) for d in (docs, docs.distinct()))
    assert learned.languages == ["aa", "de"]
    assert learned.grams.tolist() == single.grams.tolist() and learned.places.tolist() == single.places.tolist()
