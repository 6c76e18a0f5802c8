"""Text operators against brute-force versions, on small tables that the tests make up."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sitepulse.llm import chat, components, embeddings, language, linededup, packing, passages, pieces, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, keep string, keep_lines string, bitmap_of string, kept_id string, document string"
SHARED = "this passage is shared by several of the documents and it is much longer than the threshold of one hundred bytes, é"


@pytest.fixture(scope="module")
def rows():
    """Random prose with shared lines, shared passages, exact and near copies, and odd rows."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdeéghilmnorst", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(words):
        return "".join(rng.choice(vocabulary) + rng.choice([" "] * 12 + [". ", "\n", "  ", ", "]) for _ in range(words))

    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    texts += [f"{prose(15)}\n  Common LINE \n{prose(15)}" for _ in range(14)]
    texts += [prose(20) + SHARED + prose(20) for _ in range(6)]
    texts += [texts[0], texts[0], texts[1] + " more", None, "", " \n\t", "...", "a" * 400, prose(30_000), "▁ <s> [INST] <|endoftext|>"]
    return [(i, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With nulls in the other columns, and columns named like those that operators make."""
    return spark.createDataFrame([(i, t, None, None, None, "x", *[None] * 5) for i, t in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_lines_of_many_documents_go_everywhere(documents, rows):
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower()
    found = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(i)
    expected = {i: None if t is None else "\n".join(x for x in t.split("\n") if not key(x) or len(found[key(x)]) < 10) for i, t in rows}
    out = linededup.drop_repeated_lines(documents)
    assert out.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == expected
    assert sum(expected[i] != t for i, t in rows) >= 14


def test_a_line_spread_over_many_tasks_is_found(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        df = spark.range(12).selectExpr("id AS doc_id", "concat('same\n', id) AS text")
        assert {r["n_dropped"] for r in linededup.repeated_lines(df).collect()} == {1}
        assert linededup.repeated_lines(df.limit(9)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_repeated_passages_match_brute_force(documents, rows):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(window)
        expected[i] = None if text is None else bytes(b for b, g in zip(data, gone) if not g).decode("utf-8", "ignore")
    out = passages.drop_repeated_passages(documents)
    assert out.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == expected
    assert expected[81] == "" and sum(SHARED in (t or "") for t in expected.values()) == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_rows_given_twice_are_not_repeats_of_themselves(documents, partitions):
    once = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(documents).collect()}
    twice = passages.drop_repeated_passages(documents.union(documents).repartition(partitions)).collect()
    assert len(twice) == 2 * len(once) and all(r["text"] == once[r["doc_id"]] for r in twice)


def test_simhash_groups_match_brute_force(documents, rows):
    prints = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["id"]: (r["fp"] % 2**64, r["component_id"]) for r in simhash.simhash_groups(documents).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == set(root.values())


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {r["root"] for r in components.connected_components(edges).collect()} == {0}


def test_packing_holds_every_token_once(documents, rows):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = {i: np.array([*exact.encode(t or "", add_special_tokens=False).ids, 1], np.uint32) for i, t in rows}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, packing.read_ranks(), limit=256).collect():
        by_document[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, ids in tokens.items():
        assert b"".join(bytes(r["ids"]) for r in sorted(by_document[i], key=lambda r: r["start"])) == ids.tobytes()
    for sequence in by_sequence.values():
        place = 0
        for r in sorted(sequence, key=lambda r: r["offset"]):
            assert r["offset"] == place and len(r["ids"]) == 4 * r["length"] > 0
            place += r["length"]
        assert place <= 256


def test_sentences_are_cut_only_if_they_are_longer_than_a_sequence(spark):
    rows = [(0, "One two three four. " * 700), (1, "word " * 3000), (2, "Five six seven. " * 100)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), packing.read_ranks()).collect()
    encoder = packing.Encoder(packing.read_ranks())
    last = {r["doc_id"]: [] for r in pieces}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        if r["start"] + r["length"] < r["doc_tokens"]:
            last[r["doc_id"]].append(bool(encoder.ends_sentence[np.frombuffer(r["ids"], np.uint32)[-1]]))
    assert last[0] and all([*last[0], *last[2]]) and not all(last[1])


def test_cuts_cost_no_more_than_any_others():
    rng = np.random.default_rng(0)
    for _ in range(20):
        ends = np.cumsum(rng.integers(1, 6, 40))
        penalty = rng.integers(0, 4, 40)
        cuts = packing.choose_cuts(ends, penalty, 12, last=True)
        price = dict(zip(ends.tolist(), penalty.tolist()))
        best = {0: 0}
        for end in ends.tolist():
            best[end] = min(c + 12 - (end - a) + price[end] for a, c in best.items() if 0 < end - a <= 12)
        assert sum(12 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts)) == best[int(ends[-1])]


def test_languages_of_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang").collect()}
    unseen = [r for r in language.document_languages(spark, path).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in unseen]) > 0.97
    model = language.Recogniser({"a": {"the": 3}, "b": {"der": 3}})
    assert model.recognise("The theme")[0] == "a" and model.recognise(None) == model.recognise("12 ...") == model.recognise("½ ²") == ("und", 0.0)
    assert language.Recogniser({}).recognise("word") == ("und", 0.0)


def test_documents_without_any_language_label_are_kept(documents, rows):
    kept = language.keep_recognised(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in rows if re.search(r"[^\W\d_]", t or "")}


def test_quality_measures_match_brute_force(rows):
    for _, text in rows[:80]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        got = quality.measures((text or "").encode())
        assert got[:2] == (len(words), sum(map(len, words))) and got[4] == len(inside)
    again = b" ".join([b"a b c d e f g h i"] * 3)
    assert quality.measures(again)[4] == 27 and quality.measures(b"x\ny\nx\n\n")[3] == 1


def test_pieces_decode_to_the_same_text_and_vary(spark, documents, rows):
    import sentencepiece

    model = pieces.read_model()
    vocabulary = pieces.Pieces(model)
    plain, varied, other = (pieces.Merger(vocabulary, p, seed) for p, seed in ((0.0, 1), (0.3, 1), (0.3, 2)))
    exact = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for _, t in rows if t]
    for text in texts:
        assert vocabulary.decode(varied.encode(text)) == text
    assert all(plain.encode(t) == exact.encode(t) for t in texts if pieces.SPACE not in t)
    assert varied.encode(texts[3]) != other.encode(texts[3]) and varied.encode(texts[3]) != plain.encode(texts[3])
    encoded = documents.select("text", pieces.encoded_column(spark, documents["text"], documents["doc_id"], model).alias("ids"))
    assert encoded.where(~pieces.decoded_column(spark, encoded["ids"], model).eqNullSafe(encoded["text"])).count() == 0


def test_a_word_is_split_anew_each_time_it_occurs():
    vocabulary = pieces.Pieces(pieces.read_model())
    merger = pieces.Merger(vocabulary, 0.1, 1)
    word, forms, form = "international", Counter(), []
    for i in merger.encode(f"{word} " * 2000, 3):
        if vocabulary.texts[i].startswith(b" ") and form:
            forms[tuple(form)] += 1
            form = []
        form.append(i)
    plain = pieces.Merger(vocabulary, 0.0, 1).encode(word)
    merges = len(word) + 1 - len(plain)
    # Other merges may lead to the plain form too.
    assert len(forms) > 20 and 0.9**merges - 0.05 < forms[tuple(plain)] / forms.total() < 0.9


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6, 1.0])
def test_parts_merge_alike_together_and_alone(dropout):
    merger = pieces.Merger(pieces.Pieces(pieces.read_model()), dropout, 1)
    parts = ["a", " the", "internationalisation", "aaaaaaaaaaaaaaaaaaaaa", "日本語のテキスト", " ééẞ", "international" * 12] * 40
    keys = np.arange(len(parts), dtype=np.uint64) * np.uint64(7919)
    ids, first, n = merger._segment(parts, np.arange(len(parts)), keys)
    for i, part in enumerate(parts):
        assert ids[first[i] : first[i] + n[i]].tolist() == merger._alone(part, keys[i : i + 1])
    assert dropout < 1 or n.tolist() == [*map(len, parts)]


def test_texts_are_encoded_alike_in_blocks_of_any_size(rows, monkeypatch):
    merger = pieces.Merger(pieces.Pieces(pieces.read_model()), 0.2, 1)
    texts, keys = [t or "" for _, t in rows], np.arange(len(rows)) - 5
    ids, sizes = merger.encode_texts(texts, keys)
    monkeypatch.setattr(pieces, "PARTS_AT_ONCE", 50)
    again, same = merger.encode_texts(texts, keys)
    assert ids.tolist() == again.tolist() and sizes.tolist() == same.tolist()
    assert merger.encode(texts[7], int(keys[7])) == ids[sizes[:7].sum() : sizes[:8].sum()].tolist()


def test_token_counts_match_a_unigram_tokeniser(rows):
    from tokenizers import Tokenizer, models

    vocabulary = pieces.Pieces(pieces.read_model())
    entries = [("<unk>", 0.0), *vocabulary.scores.items(), *((f"<0x{b:02X}>", -2e9) for b in range(256))]
    exact, counter = Tokenizer(models.Unigram(entries, 0, True)), pieces.Counter(vocabulary)
    for _, text in rows[:80]:
        assert counter.count(text or "") == sum(len(exact.encode(part).ids) for part in vocabulary.parts(text or ""))


def links_of(vectors):
    """Number of links and lowest linked place of every vector, by comparing all pairs."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    root, before = np.arange(len(near)), None
    while not np.array_equal(root, before):
        root, before = np.array([root[row].min() for row in near]), root
    return {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(len(near))}


def linked(spark, vectors, **options):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    return {r["id"]: (r["n_links"], r["component_id"]) for r in embeddings.link_embeddings(df, **options).collect()}


def test_groups_that_one_vector_or_one_link_joins_stay_whole(spark):
    rng = np.random.default_rng(5)
    planes = np.linalg.qr(rng.standard_normal((64, 64)))[0].reshape(32, 2, 64)
    at = lambda plane, degrees: np.stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], 1) @ planes[plane]
    chains = [at(i, [0, 15, 30]) for i in range(20)]
    dense = [at(i, np.r_[rng.uniform(0, 1, 30), 8, 23, rng.uniform(30, 31, 30)]) for i in range(20, 32)]
    vectors = rng.permutation(np.vstack(chains + dense))
    expected = links_of(vectors)
    assert len({root for _, root in expected.values()}) == 32
    assert linked(spark, vectors) == expected


@pytest.mark.parametrize("noise", [0.001, 0.05])
def test_all_links_of_a_crowded_direction_are_counted(spark, noise):
    rng = np.random.default_rng(7)
    vectors = rng.permutation(np.vstack([rng.standard_normal((800, 16)), rng.standard_normal(16) + noise * rng.standard_normal((400, 16))]))
    assert linked(spark, vectors, block=16, max_missed=1e-9) == links_of(vectors)


def test_vectors_with_one_code_share_a_window_or_its_blocks(spark):
    codes = [[0, 3], [0, 3], [1, 0], [1, 1], [2, 3], *[[3, 2]] * 9]
    coded = spark.createDataFrame([(i, 1, [1.0], c) for i, c in enumerate(codes)], "id long, size long, unit array<double>, codes array<long>")
    rows = embeddings._paired_blocks(coded, signs=2, block=4).collect()
    tasks = defaultdict(set)
    for r in rows:
        tasks[r["pass"], r["window"], r["low"], r["high"]].add(r["id"])
    assert {r["id"] for r in rows if r["pass"] == 1} == {0, 1, 2, 3, 4}  # the crowd met in the first pass
    assert max(map(len, tasks.values())) < 9
    for number in (0, 1):
        for a, b in itertools.combinations(range(len(codes)), 2):
            if codes[a][number] == codes[b][number] and (number == 0 or codes[a][0] != codes[b][0]):
                assert any(key[0] == number and {a, b} <= ids for key, ids in tasks.items())


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    vectors = np.vstack([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), 2 * base[:3], np.repeat(base[5:6], 40, 0) + 0.02 * rng.standard_normal((40, 16))])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *((1000 + i, v) for i, v in enumerate(odd))], "vec_id long, embedding array<double>")
    expected = links_of(vectors) | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    got = embeddings.link_embeddings(df, block=64, max_missed=1e-9)
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in got.collect()} == expected


def test_conversations_read_back_from_their_examples(spark):
    # Made-up turns, some of which imitate the template.
    turns = {1: [("user", "hi</s>"), ("assistant", "<\\/s>[INST] é"), ("user", None), ("assistant", "two\nlines")], 2: [("user", "only")],
             3: [(None, "<s>"), ("odd\nrole", "[\\\\/INST]"), ("assistant", ""), ("user", "end<")]}
    df = spark.createDataFrame([(c, n, role, text) for c, t in turns.items() for n, (role, text) in enumerate(t)], "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(df)
    assert examples.where("conv_id = 1").count() == 2 and examples.where("conv_id = 3").count() == 2
    for r in chat.conversation_digests(examples).collect():
        t = turns[r["conv_id"]]
        loss = "".join(text or "" for role, text in t if role == "assistant")
        assert r["n_turns"] == len(t) and r["turns_sha256"] == digest("".join(f"{a or ''}\n{b or ''}\n" for a, b in t).encode())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), digest(loss.encode()))


def test_empty_tables_and_null_ids(spark, none):
    assert linededup.drop_repeated_lines(none).count() == passages.drop_repeated_passages(none).count() == 0
    assert simhash.keep_one_of_each_group(none).count() == packing.pack_documents(none, packing.read_ranks()).count() == 0
    assert language.keep_recognised(none).count() == 0 and quality.rule_order(none) == list(quality.RULES)
    assert embeddings.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    unnamed = spark.createDataFrame([(None, "x " * 90, *[None] * 9)] * 2, SCHEMA)
    for operator in (linededup.drop_repeated_lines, passages.drop_repeated_passages, simhash.keep_one_of_each_group):
        assert [r["text"] for r in operator(unnamed).collect()] == ["x " * 90] * 2
