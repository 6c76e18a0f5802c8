"""Infilling examples, the quality classifier and the dataset manifest, against plain versions of the same rules."""

import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import classifier, infill, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, n long, tree string, form string, output string, digest string"
SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """(doc_id, source, lang, n_chars, text): made-up rows with a source that holds most, nulls, marks and repeated rows."""
    rng = random.Random(5)

    def prose(words):
        return "".join(rng.choice(["la", "été", "x", "<P", "ßß", "word", "中文"]) + rng.choice([" ", "\n", " \t ", ". "]) for _ in range(words))

    texts = [None, "", " ", "\n\n", "a", " a ", "é", "a<P>b", "<S> <M>", "<", "a" * 200_000, "é " * 50_000, prose(40_000) + "<"]
    texts += [prose(rng.randint(1, 60)).strip(" ") for _ in range(900)]
    out = [(i, rng.choice(["a"] * 8 + ["b", "é", None]), rng.choice(["en", None]), rng.choice([3, None]), t) for i, t in enumerate(texts)]
    return out + [out[20], out[20], (30, "a", None, None, "same id"), (None, "a", None, 1, "no id\n"), (9999, "alone", "en", 1, "x")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With columns named like those that the operators make."""
    return spark.createDataFrame([(*row, 1, "t", "f", "o", "d") for row in rows], SCHEMA).repartition(6).cache()


def plain_example(doc_id, text):
    units = re.findall(f"{SPACE}*{WORD}+|{SPACE}+", text)
    n, digest = len(units), sha("42:" + ("" if doc_id is None else str(doc_id)))
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_examples_match_a_plain_version(documents, rows):
    got = infill.fill_in_middle(documents).withColumn("output", infill.example_text(F.col("output"))).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((row[0], *plain_example(row[0], row[4] or ""))) for row in rows)
    assert {row["form"] for row in got} == {"plain", "spm", "psm"}


@pytest.mark.parametrize("frame_bytes", [1, 7, 64, 1 << 16])
def test_texts_are_cut_at_any_unit_of_any_frame(frame_bytes):
    text = "  één twee\n\n<drie  " + "ü" * 30 + " <S vijf \t"  # made up: almost a mark
    units = re.findall(f"{SPACE}*{WORD}+|{SPACE}+", text)
    n, frames = infill.frames_of(text.encode(), max(frame_bytes, 4))
    framed = infill.FramedText(n, frames)
    assert n == len(units) and b"".join(infill.decompress(f[2]) for f in frames).decode() == text
    for low in range(n + 1):
        for high in range(low, n + 1):
            for form in ("psm", "spm", "plain"):
                prefix, middle, out = infill.example(framed, form, low, high)
                if form != "plain":
                    assert (prefix, middle) == (len("".join(units[:low])), len("".join(units[low:high])))
                assert b"".join(infill.restored(out, form)).decode() == text


def test_only_the_frames_with_a_cut_are_decompressed(monkeypatch):
    n, frames = infill.frames_of(b" ".join(b"%06d" % i for i in range(10_000)), 700)
    opened, decompress = [], infill.decompress
    monkeypatch.setattr(infill, "decompress", lambda frame: opened.append(frame) or decompress(frame))
    infill.example(infill.FramedText(n, frames), "psm", 2_222, 7_777)
    assert len(frames) == 100 and len(set(opened)) == 2


def plain_tree(digests):
    """The levels of a tree, leaves first."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, place):
    out = []
    for nodes in levels[:-1]:
        begin = place - place % 3
        out.append(("".join(nodes[begin:place]), "".join(nodes[place + 1 : begin + 3])))
        place //= 3
    return out


def plain_digest(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def damaged(row):
    return (*row[:4], row[4].replace("\n", "") if row[0] is not None and row[4] and crc32(str(row[0]).encode()) % 2 == 0 else row[4])


def test_manifest_matches_a_plain_tree(documents, rows):
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = sorted(map(repr, map(tuple, manifest.verified_rows(documents, {"text": text}).collect())))
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, plain_digest(r))) for s in sources}
    trees = {s: plain_tree([plain_digest(r) for r in group]) for s, group in groups.items()}
    top = plain_tree([trees[s][-1][0] for s in sources])
    expected = []
    for number, s in enumerate(sources):
        for place, row in enumerate(groups[s]):
            way = siblings(trees[s], place) + siblings(top, number)
            folded = plain_digest(damaged(row))
            for before, after in way:
                folded = sha(before + folded + after)
            root = top[-1][0]
            expected.append((row[0], trees[s][0][place], trees[s][-1][0], root, sha("".join(b + a for b, a in way)), folded, folded == root))
    assert len(groups["a"]) > 600 and {row[-1] for row in expected} == {True, False}
    assert got == sorted(map(repr, expected))


def test_every_row_of_an_unchanged_dataset_fits_its_manifest(spark):
    df = spark.range(100).selectExpr("id AS doc_id", "if(id < 90, 'a', string(id)) AS source", "'' AS lang", "id AS n_chars", "'x' AS text")
    whole = manifest.verified_rows(df).collect()
    levels = [manifest.Levels([sha(str(i)).encode() for i in range(n)], n) for n in (1, 2, 3, 10, 90)]
    for tree in levels:
        assert all(tree.fold(i, d) == tree.top for i, d in enumerate(tree.nodes[0]))
    assert all(row["verified"] for row in whole) and len(whole) == 100 and len({row["root"] for row in whole}) == 1


def test_manifest_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.verified_rows(none).count() == 0 and infill.fill_in_middle(none).count() == 0


def test_quality_of_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    unseen = [r for r in classifier.scored_documents(spark, path).collect() if r["held_out"] and r["doc_id"] in truth]
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in unseen]) > 0.97


def test_scores_add_up_all_pairs_of_features():
    rng = np.random.default_rng(1)
    machine = classifier.FactorisationMachine(0.1, rng.normal(0, 0.3, (classifier.SLOTS, 1 + classifier.FACTORS)))
    slots = classifier.features("Some words, and SOME more\nwords 12".encode(), 34)
    x, table = classifier.values(slots), machine.table[slots]
    total = 0.1 + sum(x * table[:, 0])
    total += sum(x[i] * x[j] * (table[i, 1:] @ table[j, 1:]) for i in range(len(slots)) for j in range(i))
    assert machine.score(slots) == pytest.approx(1 / (1 + np.exp(-total)))


def test_odd_documents_and_labels_get_a_score(spark, documents):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(40)] + [(1, None, 1), (None, 1, 1), (1, 0, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = classifier.learn(documents, known)
        scores = documents.select(classifier.score_column(spark, F.col("text"), F.col("n_chars"), model).alias("score"))
        assert scores.where("score BETWEEN 0 AND 1").count() == documents.count()
