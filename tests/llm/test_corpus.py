"""Deduplication, decontamination, chat formatting and tokenising against brute force (all texts made up for the tests)."""

import random
import re
import sys

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tabular_insights.llm import byte_bpe, chat_format, components, decontamination, exact_dedup, near_dedup

ODD = [(901, None), (902, ""), (903, " \n"), (904, "one"), (905, "one"), (906, "many words " * 20_000)]


def prose(n, seed, words=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def test_exact_copies(make_docs):
    rows = [(5, "a  b"), (3, "a\tb"), (4, " a b"), *ODD, *[(i, "hot") for i in range(1000, 1300)]]
    got = {r.doc_id: r for r in exact_dedup.mark_copies(make_docs(rows)).collect()}
    assert [(got[i].keep_id, got[i].group_size, got[i].kept) for i in (5, 3, 4, 901, 902, 903)] == [(3, 2, False), (3, 2, True), (4, 1, True), (901, 2, True), (901, 2, False), (903, 1, True)]
    assert {(got[i].keep_id, got[i].group_size) for i in range(1000, 1300)} == {(1000, 300)}
    left = exact_dedup.drop_copies(make_docs(rows))
    assert left.columns == make_docs([]).columns and left.count() == 7
    assert exact_dedup.mark_copies(make_docs([])).count() == 0


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_brute_force(make_docs, length):
    draw, rows = random.Random(length), [(i, prose(60, i)) for i in range(40)]
    base = prose(80, 99).split()
    for i in range(100, 220):  # near copies around the threshold, and copies of copies
        words = list(base if i % 3 else rows[-1][1].split())
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(40)}"
        rows.append((i, " ".join(words)))
    for i in range(300, 380):  # shortened copies: some match each other or a near copy, but not the whole text
        words = base[draw.randint(0, 8) : draw.randint(50, 80)]
        words[draw.randrange(len(words))] = f"edit{draw.randrange(40)}"
        rows.append((i, " ".join(words)))
    rows += ODD
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k : k + length]) for k in range(len(words) - length + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(make_docs(rows), length).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_one_row_of_each_text_stays_whatever_the_ids(make_docs):
    rows = [(1, "a"), (5, "a"), (5, "b"), (None, "a"), (None, "c"), (None, "c"), (7, "d"), (7, "d")]
    docs = make_docs(rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a", 1), ("b", 5), ("c", None), ("d", 7)]


def test_near_duplicates_with_null_ids(make_docs):
    long, other = prose(100, 1), prose(100, 2)
    rows = [(None, long), (3, long), (4, long + " end"), (None, long + " stop"), (None, other), (None, other), (None, other + " end")]
    found = near_dedup.near_duplicates(make_docs(rows)).collect()
    assert sorted(r.component_id for r in found)[:4] == [3] * 4 and len({r.component_id for r in found}) == 2
    assert [r.doc_id for r in found if r.component_id == 3 and r.kept] == [3]
    assert sorted(r.doc_id or 0 for r in near_dedup.drop_near_duplicates(make_docs(rows)).collect()) == [0, 3]


def test_near_duplicates_of_nothing(make_docs):
    assert near_dedup.near_duplicates(make_docs([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 900)] + [(7, 7), (900, 901), (900, 901)]
    got = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 500 for i in range(500, 900)}, 900: 900, 901: 900}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 400])
def test_benchmark_passages(spark, make_docs, pass_bytes):
    items = [(str(i), prose(25, i, 9)) for i in range(8)] + [("s", "Tiny item"), ("n", None), (None, "w1 W2 w3"), ("e", "")]
    rows = [(i, f"{prose(30, i + 50, 9)}. {items[i % 8][1][:60]} tiny ITEM {prose(20, i, 9)}") for i in range(60)] + ODD
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.find_passages(make_docs(rows), benchmark, pass_bytes=pass_bytes).collect()
    cut = lambda text: re.findall(r"[a-z0-9]+", (text or "").lower())
    for r in got:
        words, hit, names = cut(r.text), set(), set()
        for name, item in items:
            item = cut(item)
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
            places = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows] if size else []
            hit |= {k + j for k in places for j in range(size)}
            names |= {name or ""} if places else set()
        assert (r.passages.n_words, r.passages.n_hit, set(r.passages["items"])) == (len(words), len(hit), names)
    kept = decontamination.drop_contaminated(make_docs(rows), benchmark)
    assert kept.columns == make_docs([]).columns and kept.count() == sum(r.passages.n_hit == 0 for r in got)


def test_repeated_benchmark_items_are_searched_once(spark, make_docs, monkeypatch):
    sizes, build = [], decontamination.build_searchers
    monkeypatch.setattr(decontamination, "build_searchers", lambda texts, window: sizes.append(len(texts)) or build(texts, window))
    items = spark.createDataFrame([("a", prose(20, 1))] * 50, "item_id string, text string")
    decontamination.find_passages(make_docs([(1, "x")]), items, pass_bytes=1000)
    assert sizes == [1]


def test_chats_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "\\", "\\-", "[\\INST]", "<s><s>", None, "", "a\nb", "<<s>/s>", "\\\\-<|im_end|>"]
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", texts[(c + t) % len(texts)], "x") for c in range(10) for t in range(4)]
    turns += [(77, 0, "assistant", "first", "x"), (78, None, None, None, "x"), (79, 0, "user", "open", "x"), (79, 0, "user", "open", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, segments string")
    chats = chat_format.format_chats(frame).withColumn("back", chat_format.read_turns(chat_format.formatted(F.col("segments"))))
    for r in chats.collect():
        said = sorted((t or 0, role or "", text or "") for c, t, role, text, _ in turns if c == r.conv_id)
        assert [tuple(b) for b in r.back] == [s[1:] for s in said]
        assert r.valid == (r.conv_id < 10)
    assert chat_format.chat_digests(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def encoder():
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks())
    return byte_bpe.Encoder(ranks), tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_common_encoder(encoder):
    ours, theirs = encoder
    draw = random.Random(2)
    texts = ["", "  \n x", "aaaa" * 60, "it's été 12345 ...", "  ", "🙂👍🏽"] + ["".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(160, 0x3000)])) for _ in range(60)) for _ in range(300)]
    for text in texts:
        ids = ours.encode(text)
        assert ids == theirs.encode_ordinary(text) and ours.decode(ids) == text.encode()


def test_texts_are_cut_by_the_split_pattern():
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    shuffled = "".join(random.Random(3).sample(every, len(every)))
    for text in (every, shuffled, "it's  \x1c\x85 a\u3000 \n"):
        assert byte_bpe.Encoder({}).cut(text) == regex.findall(byte_bpe.SPLIT_PATTERN, text)


def test_pieces_met_again_are_encoded_once(encoder, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 40)
    words, searched = encoder[0].vocabulary, []
    monkeypatch.setattr(words, "encode", lambda data: searched.append(data) or type(words).encode(words, data))
    pieces = byte_bpe._Pieces(words)
    for i in range(200):  # made-up words
        assert pieces["qzxqzx"] == ",".join(map(str, encoder[1].encode_ordinary("qzxqzx"))) and pieces[f"qzx{i}jq"]
    assert searched.count(b"qzxqzx") == 1 and len(pieces) + len(pieces.older) <= 40


def test_forgotten_pieces_free_their_memory_and_come_back_alike(encoder):
    ours = encoder[0]
    before = ours.encode("made-up wordsqzx")
    ours.pieces.forget()
    assert not (ours.pieces or ours.pieces.older or ours.vocabulary.pairs)
    assert ours.encode("made-up wordsqzx") == before


def test_appends_and_edits_are_exact(encoder):
    words, draw = encoder[0].vocabulary, random.Random(4)
    table = byte_bpe.PrefixTable(words)
    for _ in range(200):
        piece = bytes(draw.choice(b"abcdeing") for _ in range(draw.randint(0, 9)))
        a = draw.randint(0, len(table.data))
        table.replace(a, draw.randint(a, min(len(table.data), a + 9)), piece)
        table.append(piece)
        assert table.last == byte_bpe.PrefixTable(words, table.data).last


def test_token_digests(make_docs):
    got = {r.doc_id: r for r in byte_bpe.token_digests(make_docs(ODD), byte_bpe.read_ranks()).collect()}
    assert (got[901].n_tokens, got[902].n_tokens) == (0, 0) and all(r.round_trip for r in got.values())


def test_ids_decode_to_the_text(make_docs):
    ranks = byte_bpe.read_ranks()
    tokens = make_docs([*ODD, (7, "été 🙂")]).select("text", byte_bpe.encode_checked(F.col("text"), ranks).alias("t"))
    for r in tokens.select("text", "t.round_trip", byte_bpe.decode_ids(F.col("t.token_ids"), ranks).alias("back")).collect():
        assert r.round_trip and bytes(r.back).decode() == (r.text or "")


def test_near_duplicates_of_a_shared_id_lose_no_unique_text(make_docs):
    near = prose(100, 1).split()
    rows = [(1, " ".join(near)), (5, " ".join([*near, "more"])), (5, prose(60, 2)), (7, "d"), (7, "d"), (None, " ".join(["less", *near])), (8, None), (8, "")]
    left = near_dedup.drop_near_duplicates(make_docs(rows))
    assert left.columns == make_docs([]).columns
    assert sorted((str(r.doc_id), r.text or "") for r in left.collect()) == sorted((str(i), rows[k][1] or "") for k, i in ((0, 1), (2, 5), (3, 7), (4, 7), (6, 8), (7, 8)))


def long_words(n=1024):
    """Two words of a and b whose sums modulo a power of two agree for any odd base."""
    word = "".join("ab"[i.bit_count() & 1] for i in range(n))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_words_stay_apart(spark, make_docs):
    one, other = long_words()
    docs = make_docs([(1, one), (2, other), (3, one.upper())])
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
    items = spark.createDataFrame([("i", one)], "item_id string, text string")
    assert {r.doc_id: r.contaminated for r in decontamination.contamination(docs, items).collect()} == {1: True, 2: False, 3: True}
