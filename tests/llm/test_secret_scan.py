"""All keys and tokens here are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from roastery.llm import secret_scan as scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_keys(text: str | None) -> list[tuple[int, int, int, str]]:
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def texts() -> list[str | None]:
    draw = random.Random(8)
    parts = [
        "password = ", "token: 'abcdefgh1'", "token: secret: abcdefghij", "API_KEY=\"zz", "AKIA1234567890AB", "AKIAAKIA", "é🙂", " \n",
        "0123456789abcdef" * 2, "deadbeef", "secret=", "Passwd:x", "api-key", "KEY", "=", "abcdefghijk", "A" * 20,
    ]
    return ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(300)] + ["token=abcdefgh1 " * 700]


def test_key_spans_match_a_plain_version(spark, odd_texts):
    rows = list(enumerate(texts() + odd_texts))
    found = spark.createDataFrame(rows, "doc_id bigint, text string").select(
        "doc_id", scan.key_spans(F.coalesce("text", F.lit(""))).alias("spans")
    )
    for doc_id, spans in found.collect():
        assert [tuple(s) for s in spans] == plain_keys(rows[doc_id][1]), rows[doc_id]


def test_entropy_matches_a_plain_version(spark):
    draw, alphabet = random.Random(2), "abcdefgh"
    strings = ["".join(draw.choices(alphabet[: draw.randint(1, 8)], k=draw.randint(0, 60))) for _ in range(80)]

    def most(s: str) -> float:
        windows = [Counter(s[i : i + 16]) for i in range(len(s) - 15)]
        return max((-sum(n / 16 * math.log2(n / 16) for n in w.values()) for w in windows), default=0.0)

    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", scan.window_entropy(F.col("s"), alphabet, 16))
    for s, bits in rows.collect():
        assert abs(bits - most(s)) < 1e-9


def test_random_strings_are_found_and_allowed_ones_are_not(spark):
    rows = [
        (1, "see kJ8s0Qz1Lm5Xv2Rt9Bw4 here"), (2, "id 3f2b8c1e-9d4a-4b7c-8e5f-0a1b2c3d4e5f"), (3, "Donaudampfschifffahrtsgesellschaft1"),
        (4, "example-kJ8s0Qz1Lm5Xv2Rt9Bw4"), (5, "token = kJ8s0Qz1Lm5Xv2Rt9Bw4"), (6, None), (7, "9F8E7D6C5B4A39281706F5E4D3C2B1A0"),
    ]
    found = spark.createDataFrame(rows, "doc_id bigint, text string").select("doc_id", scan.find_secrets(F.col("text")).alias("f"))
    random_spans = {r["doc_id"]: scan_text(r["f"]["random"]) for r in found.collect()}
    assert random_spans[1] == ["random_base64:4:24"]
    assert random_spans[7][0] == "random_hex:0:32"
    assert not any(random_spans[i] for i in (2, 3, 4, 5, 6))


def scan_text(spans) -> list[str]:
    return [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans]


def test_masked_texts_hold_no_secret(spark, odd_docs):
    docs = spark.createDataFrame(
        [(1, "a\nmy token = 'abcdefgh12' and AKIA1234567890AB.\nend", 5), (2, "clean", 99), (3, None, None)],
        "doc_id bigint, text string, n_chars bigint",
    )
    rows = {r["doc_id"]: (r["text"], r["n_chars"]) for r in scan.mask_secrets(docs).collect()}
    masked = "a\nmy [SECRET]' and [SECRET].\nend"
    assert rows == {1: (masked, len(masked)), 2: ("clean", 99), 3: (None, None)}
    plain = odd_docs.where("doc_id <> 9")  # a long run of one hex digit has the form of a key
    same = scan.mask_secrets(plain)
    assert same.schema == plain.schema and sorted(same.collect(), key=str) == sorted(plain.collect(), key=str)


def test_masks_stand_where_the_spans_are(spark):
    every = spark.createDataFrame(list(enumerate(texts())), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in every.select("*", scan.find_secrets(F.col("text")).alias("f")).collect()}
    for doc_id, text in scan.mask_secrets(every).collect():
        before, at, expected = found[doc_id]["text"], 0, ""
        for span in sorted([*found[doc_id]["f"]["keys"], *found[doc_id]["f"]["random"]]):
            if span["start"] >= at:
                expected += before[at : span["start"]] + "[SECRET]"
            at = max(at, span["end"])
        assert text == expected + before[at:]


def test_digest_of_no_spans_is_that_of_empty_text(spark):
    row = spark.sql("SELECT 'nothing' AS text").select(F.sha2(scan.listed(scan.key_spans(F.col("text"))), 256)).first()
    assert row[0] == hashlib.sha256(b"").hexdigest()


def test_harmless_words_elsewhere_in_a_path_hide_no_key(spark):
    key = "kJ8s0Qz1Lm5Xv2Rt9Bw4"
    found = [f"com/samples/{key}", f"{key}/example", f"0123456789/{key}", f"a/dummy/kJ8s0Qz1L/{key}/b"]
    harmless = [f"com/example-{key}/a", f"{key}-sample/b1", "sample1/some-quite-long-path-of-words", "A/abcdefghijklmnopqrstuvwxyz0123456789+/"]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(found + harmless)], "doc_id bigint, text string")
    spans = {r["doc_id"]: scan_text(r["f"]["random"]) for r in docs.select("doc_id", scan.find_secrets(F.col("text")).alias("f")).collect()}
    assert spans == {i: [f"random_base64:4:{4 + len(t)}"] if t in found else [] for i, t in enumerate(found + harmless)}
    masked = {r["doc_id"]: r["text"] for r in scan.mask_secrets(docs).collect()}
    assert masked == {i: "see [SECRET] here" if t in found else f"see {t} here" for i, t in enumerate(found + harmless)}


def test_ordinary_addresses_paths_and_names_stay(spark):
    words = ["the-best-way-to-cook-rice", "report-final", "how_to_fix_a_bicycle_in_10_steps", "Quarterly-Results-2023", "top-100-songs-of-the-1990s"]
    plain = [f"https://news.test/2023/05/{w}" for w in words] + [f"/home/ann/projects/2024/{w}.txt" for w in words]
    plain += [f"http://www.shop.test/en/p/{i}/{w}/reviews?page={i}" for i, w in enumerate(words, 11)]
    plain += [f"C:/Users/bob/Documents/{w}/v{i}/notes.md" for i, w in enumerate(words, 3)]
    plain += [f"org/apache/commons/{name}-{i}.{i + 1}.jar" for i, name in enumerate(["lang3", "text", "io", "collections4", "math3"])]
    plain += [f"{name}_{i}.{i}-{i}ubuntu{i}_amd64.deb" for i, name in enumerate(["libstdc++6", "python3-setuptools", "fonts-dejavu-core", "gcc-12-base"], 2)]
    plain += [f"/usr/lib/python3/dist-packages/{name}/tests/test_{name}_v2.py" for name in ["numbers", "calendar", "networking", "translation"]]
    plain += [f"s3://bucket-{i}/year=2024/month=0{i}/part-0000{i}-data" for i in range(1, 9)]
    plain += [f"feature/JIRA-{100 * i}/make-the-import-job-{i}-times-faster" for i in range(1, 10)]
    assert len(set(plain)) >= 50
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(plain)], "doc_id bigint, text string")
    masked = {r["doc_id"]: r["text"] for r in scan.mask_secrets(docs).collect()}
    assert masked == {i: f"see {t} there" for i, t in enumerate(plain)}
