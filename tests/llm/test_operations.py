"""Each text operation against a brute-force version, a round trip or held-out accuracy.

All texts here are made up for the tests; insults are plain words that stand for toxic ones.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sortwright.llm import exchange, jaccard, labelled, language, neighbours, packing, quality, rules, sentencepieces, sharding, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, n_words string, label int, `odd name` int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int, syllables: str = "ta re mi on el us ka po") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Texts with nulls, empty and white-space texts, copies, near copies and one long text."""
    rng = random.Random(1)
    base = prose(rng, 120).split()
    rows: list[tuple[int | None, str | None]] = [(i, prose(rng, rng.randint(1, 90))) for i in range(60)]
    for i in range(60, 110):  # near copies at every distance from the base
        own = list(base)
        for at in rng.sample(range(120), i % 12):
            own[at] = prose(rng, 1)
        rows.append((i, " ".join(own)))
    rows += [(110, None), (111, ""), (112, " \n\t "), (113, rows[3][1]), (113, rows[3][1]), (114, "one"), (115, "ONE"), (116, prose(rng, 30_000)), (117, "x" * 50_000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash", None, 1) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingles(text: str | None) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


@pytest.mark.parametrize("block", [4_000_000, 1_000])
def test_near_duplicates_find_every_component(docs, empty, texts, block):
    sets = {i: shingles(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    got = jaccard.near_duplicates(docs, block_shingles=block).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(sets[i]), root(i)) for i, _ in texts)
    if block == 1_000:
        assert jaccard.near_duplicates(empty).count() == 0


def test_links_connect_what_a_comparison_of_all_pairs_connects():
    rng = np.random.default_rng(5)
    sets = []
    for family in (*[3] * 150, 60):
        base = rng.integers(0, 1 << 62, 16)
        for _ in range(family):
            own = base.copy()
            own[rng.integers(0, 16, rng.integers(0, 4))] = rng.integers(0, 1 << 62)
            sets.append(np.unique(own).astype(np.uint64))
    sets.sort(key=len)
    plain = [set(x.tolist()) for x in sets]
    pairs = [(i, j) for i, a in enumerate(plain) for j, b in enumerate(plain[:i]) if 100 * len(a & b) >= 75 * len(a | b)]
    links = jaccard.search_block(np.array([len(x) for x in sets]), sets, 75)
    assert set(links) <= set(pairs)

    def classes(edges):
        forest = jaccard._Forest(len(sets))
        for a, b in edges:
            if forest.label[a] != forest.label[b]:
                forest.join(a, b)
        return {frozenset(m) for m in forest.members.values()}

    assert classes(links) == classes(pairs) and len(links) == len(sets) - len(classes(pairs))


def test_null_ids_take_part_but_name_no_component(spark):
    text = "a b c d e f g"
    df = spark.createDataFrame([(None, text), (7, text), (None, "x"), (None, None)], "doc_id long, text string")
    assert Counter(map(tuple, jaccard.near_duplicates(df).collect())) == Counter([(None, 3, 7), (7, 3, 7), (None, 1, None), (None, 0, None)])


def test_repeated_passages_leave_later_texts_only(spark, docs, empty, texts):
    rng = random.Random(2)
    passage = prose(rng, 80)
    rows = [(i, f"{prose(rng, 40)} {passage} {prose(rng, 40)}") for i in range(6)] + [(9, prose(rng, 200)), (10, None), (11, "short"), (12, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in substrings.without_repeats(df).collect()}
    middle = " ".join(passage.split()[15:65])
    assert [middle in got[i].text for i in range(6)] == [True] + [False] * 5
    for i, text in rows[1:6]:
        own = text.split()
        assert got[i].text.startswith(" ".join(own[:40])) and got[i].text.endswith(" ".join(own[-40:]))
        assert len(own) - len(got[i].text.split()) == got[i].removed_words
    assert all(got[i].text == t and got[i].removed_words == 0 for i, t in [rows[0], *rows[6:]])
    whole = substrings.without_repeats(docs)
    assert whole.columns == [*docs.columns, "removed_words"] and whole.count() == len(texts)
    assert substrings.without_repeats(empty).count() == 0


def passages(text: str, least: int) -> tuple[list[str], list[tuple[int, int]]]:
    """Words of a text and the chunks it is cut into, byte by byte and cut by cut."""
    raw, places, h = text.encode(), [], 0
    rolling = []
    for byte in raw:
        h = (2 * h + int(substrings._GEAR[byte])) % 65536
        rolling.append(h)
    starts = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", raw)]
    places = [k for k, at in enumerate(starts) if k == 0 or at >= 16 and rolling[at - 1] < substrings.CUT_RATE * 65536]
    ends = [*places, len(starts)]
    found = []
    for place in places:
        end = next((e for e in ends if e >= place + least), None)
        if end:
            found.append((place, end))
    return WORD.findall(text), found


@pytest.mark.parametrize("parts", [1, 4])
def test_repeats_match_a_walk_over_all_passages(spark, parts):
    rng = random.Random(6)
    stock = [prose(rng, rng.randint(5, 60)) for _ in range(8)]
    texts = [" ".join(rng.choice(stock) if rng.random() < 0.5 else prose(rng, 9) for _ in range(rng.randint(0, 12))) for _ in range(80)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), parts), "doc_id long, text string")
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words, found = passages(text, 12)
        gone = set()
        for begin, end in found:
            chunk = tuple(words[begin:end])
            if chunk in seen:
                gone.update(range(begin, end))
            seen.add(chunk)
        want[i] = ([w for k, w in enumerate(words) if k not in gone], len(gone))
    got = {r.doc_id: (r.text.split(), r.removed_words) for r in substrings.without_repeats(df, min_words=12).collect()}
    assert got == want and sum(n for _, n in want.values()) > 500


def test_equal_hashes_of_different_texts_do_not_match(spark):
    rows = [(i, f"text {i % 30}" if i < 40 else f"alone {i}") for i in range(80)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5), "id long, text string")

    def hashes_of(table):
        checks = [zlib.crc32(t.encode()) for t in table["text"].to_pylist()]
        return np.full(len(checks), 7, np.uint64), np.array(checks, np.uint32)

    def finish(table, shared):
        _, at, hit = shared.find(*hashes_of(table))
        earlier = [bool(h and shared.earlier[a]) for a, h in zip(at, hit)]
        return pa.table({"id": table["id"], "shared": hit, "earlier": earlier})

    got = exchange.with_shared_hashes(df, "text", hashes_of, finish, "id long, shared boolean, earlier boolean", checked=True)
    assert {r.id: (r.shared, r.earlier) for r in got.collect()} == {i: (i < 10 or 30 <= i < 40, 30 <= i < 40) for i in range(80)}


@pytest.mark.parametrize("ranges", [1, 8, 1688, (1 << 17) - 1, 1 << 17, 6_400_000])
def test_range_and_quotient_give_the_key_back(ranges):
    hashes = np.random.default_rng(3).integers(0, 2**64, 1000, dtype=np.uint64)
    keys = exchange.keyed(hashes, ranges)
    assert (keys // np.uint64(ranges) < 1 << 47).all() and (keys % np.uint64(ranges) == hashes % np.uint64(ranges)).all()
    assert len(np.unique(keys)) == 1000


def test_packing_tasks_follow_the_cluster(spark):
    rng = random.Random(8)
    rows = [(i, rng.randint(1, 100), "kept") for i in range(4000)]
    pieces = spark.createDataFrame(rows, "id long, length long, group string")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = {}
    for limit in (2, 20):
        packed = packing.pack(pieces, capacity=100, open_sequences=limit, group_sequences=10)
        assert packed.rdd.getNumPartitions() == tasks
        out = packed.collect()
        assert sorted((r.id, r.length, r.group) for r in out) == rows
        ends = Counter()
        for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends[r.sequence_id]
            ends[r.sequence_id] += r.length
        assert max(ends.values()) <= 100
        made[limit] = len(ends)
    least = sum(length for _, length, _ in rows) / 100
    assert made[20] <= 1.05 * least < made[2]  # twice a group's sequences are enough; a tight limit closes some early


def test_packing_keeps_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = packing.pack(packing.pieces(docs, path, capacity=512), capacity=512).collect()
    tokenizer = Tokenizer.from_file(path)
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for i, t in texts)
    by_doc = defaultdict(list)
    for r in sorted(out, key=lambda r: r.start):
        by_doc[r.doc_id].append(r.ids)
    assert {i: sum(p, []) for i, p in by_doc.items() if i != 113} == {k[0]: list(k[1:]) for k in want if k[0] != 113}
    ends = defaultdict(int)
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512 and len(ends) <= 1.01 * sum(ends.values()) / 512 + 1
    assert packing.pack(packing.pieces(empty, path)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizers_ids(name, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    odd = ["It's the END. Really?! a!. b,, c.\n", "É été Œuvre straße ŒUVRE. ñ ÿ.", "x <|endoftext|> A <|ENDOFTEXT|>", "a\u0301. I\u0307 Σας ΣΑΣ", "\t tab\x1c 12.5, 3", "don't. we'll, they've! I'd"]
    if not packing.WordCache(path).folds:
        pytest.skip("this tokenizer joins words with the white space before them")
    own = [t for _, t in texts if t] + odd
    cached = packing.WordCache(path).encode(own)
    assert [x.tolist() for x in cached] == [e.ids for e in Tokenizer.from_file(path).encode_batch(own, add_special_tokens=False)]


def test_fullest_sequence_closes_first():
    open_ = packing.OpenSequences(10, 2)
    assert [open_.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (1, 7)]


def test_shards_differ_by_one_row_at_most(spark, docs, empty, texts):
    hot = docs.select("doc_id", "text").union(spark.range(500).select(F.lit(5).cast("long"), F.lit("hot")))
    out = sharding.sharded(hot, "doc_id", 7).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert len(out) == len(texts) + 500 and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.sharded(empty, "doc_id", 7).count() == 0


def test_keys_go_to_the_next_node_whose_shard_has_room(spark):
    keys = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("id"), F.lit(1).alias("_place"), F.lit(2).alias("_row"))
    placed = sharding.sharded(keys, "id", 5, virtual_nodes=4).withColumn("at", F.xxhash64("id").cast("double")).collect()
    nodes = sorted(zip(*sharding.ring_nodes(5, 4)))
    full = {s for s in range(5) if sum(r.shard == s for r in placed) == 3000 // 5}
    assert full == set(range(5)) and placed[0].asDict().keys() == {"id", "_place", "_row", "shard", "slot", "at"}
    owner = lambda at: next((s for place, s in nodes if at < place), nodes[0][1])
    own = Counter(owner(r.at) for r in placed)
    for r in placed:  # a key leaves its owner only if more keys belong there than fit
        assert r.shard == owner(r.at) or own[owner(r.at)] > 600
    for s in range(5):
        kept = sum(r.shard == s == owner(r.at) for r in placed)
        assert kept == min(own[s], 600)


def test_more_shards_move_few_keys(spark):
    keys = spark.range(20_000)
    place = lambda shards: {r.id: r.shard for r in sharding.sharded(keys, "id", shards).collect()}
    few, more = place(8), place(9)
    assert set(few.values()) == set(range(8)) and set(more.values()) == set(range(9))
    assert sum(few[i] != more[i] for i in few) < 1.5 * len(few) / 9
    both = sharding.sharded(keys, "id", 8, grown=9).collect()
    assert {r.id: (r.shard, r.grown_shard) for r in both} == {i: (few[i], more[i]) for i in few}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    v = rng.standard_normal((3000, 12)).round(2)
    v[100:400] = v[100]  # one very common vector
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (5004, []), (None, [1.0] * 12), (5005, [float("inf")] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0"), shard_vectors=800).collect()
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    for q in range(0, 3000, 50):
        cosine = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort((np.arange(3000), -cosine)) if i != q][:5]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in own] == want and np.allclose([r.score for r in own], cosine[want])
    assert {r.query_id for r in got} == set(range(0, 3000, 50))
    few = neighbours.nearest(df.where("vec_id < 3"), df.where("vec_id = 0"))
    assert few.count() == 2 and neighbours.nearest(df.where("false"), df).count() == 0


def test_ties_of_scaled_vectors_go_to_the_smallest_ids():
    rng = np.random.default_rng(2)
    v = rng.standard_normal((2000, 8))
    ids = rng.permutation(2000)
    v[:700] = v[0] * rng.integers(1, 900, 700)[:, None]
    ask = int(ids[0])
    query, found, cosine = neighbours.search_shard(ids, v, np.array([ask]), v[:1], 5, 1.0)
    assert found.tolist() == [i for i in sorted(ids[:700].tolist()) if i != ask][:5] and np.allclose(cosine, 1)


def test_pieces_equal_those_of_the_library(spark, docs, empty, texts, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as model

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    extra = ["  two  spaces ", "tabs\tand\nlines", "▁ 語 é 😀 ́", "     x" * 3, "unbelievable internationalisation"]
    strings = [t for _, t in texts if t is not None] + extra
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = sentencepieces.Pieces(path)
    assert [x.tolist() for x in sentencepieces.PieceCache(pieces).encode(strings)] == library.encode(strings)
    coded = sentencepieces.encoded(docs, pieces)
    back = sentencepieces.decoded(coded, pieces)
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(texts)
    assert set(back.columns) == set(docs.columns) and sentencepieces.encoded(empty, pieces).count() == 0

    unigram = model.ModelProto()  # the same pieces and scores, to be chosen by the best sum
    with open(path, "rb") as f:
        unigram.ParseFromString(f.read())
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    words = sorted({w for t in extra + strings[:30] for w in WORD.findall(t)})
    pieces = sentencepieces.Pieces(str(tmp_path / "unigram.model"))
    for word, ids in zip(words, sentencepieces.PieceCache(pieces).encode(words)):
        want = library.encode(word)
        assert library.decode(ids.tolist()) == library.decode(want) and pieces.score[ids].sum() == pieces.score[want].sum()


def test_rule_measures_match_a_plain_count(docs, empty, texts):
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rules.measured(docs).collect())
    want = Counter()
    for i, text in texts:
        text = text or ""
        w = WORD.findall(text)
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[(i, len(w), sum(map(len, w)), sum(map(text.count, rules.SYMBOLS)), len(lines) - len(set(lines)), len(covered))] += 1
    assert got == want and rules.measured(empty).count() == 0


@pytest.fixture(scope="module")
def marked(spark):
    """Good, bad (symbols after words) and toxic texts in two made-up languages."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        lang = "aa" if i % 2 else "bb"
        w = prose(rng, rng.randint(20, 120), "ta re mi on el us" if i % 2 else "sch ung ver ich zu ein").split()
        bad, toxic = i % 7 == 0, i % 5 == 0
        if toxic:
            w[rng.randrange(len(w))] = "grobnik" + rng.choice(["", "s", "ung", "al"])
        rows.append((i, " ".join(x + "###" * bad for x in w), lang, int(not bad), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    return df.where("doc_id < 600"), df.where("doc_id >= 600")


def agreement(scores, truth, label: str) -> float:
    return scores.join(truth, "doc_id").agg(F.avg((F.expr("score >= 0.7") == F.expr(f"{label} = 1")).cast("int"))).first()[0]


def test_quality_of_unseen_texts(marked, docs, empty, texts):
    seen, unseen = marked
    model = quality.fit_documents(seen, seen)
    assert agreement(quality.quality_scores(unseen, model), unseen, "quality") > 0.97
    scores = [r.score for r in quality.quality_scores(docs, model).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    unfit = quality.fit_documents(seen, seen.where("false"))
    assert {r.score for r in quality.quality_scores(unseen, unfit).collect()} == {0.5}
    assert quality.quality_scores(empty, model).count() == 0


@pytest.mark.parametrize("labelled", [[("", 1), ("good text here", 0)], [(None, 0), (" ", 1)], [("one", 1), ("", 0), ("two", 0)], []])
def test_toxicity_learns_and_scores_empty_texts(labelled):
    model = toxicity.fit([t for t, _ in labelled], np.array([y for _, y in labelled]))
    for batch in ([""], [None], ["", "bad", None, " "], []):
        scores = model.predict(batch)
        assert len(scores) == len(batch) and ((scores >= 0) & (scores <= 1)).all()
        assert all(s == 0 for s, t in zip(scores, batch) if not (t or "").strip())


def test_toxicity_of_unseen_texts(marked, docs, texts):
    seen, unseen = marked
    model = toxicity.fit_documents(seen, seen)
    assert agreement(toxicity.toxicity_scores(unseen, model), unseen, "toxic") > 0.95
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert scores[110] == scores[111] == 0 and all(0 <= s <= 1 for s in scores.values())
    unfit = toxicity.fit_documents(seen, seen.where("false"))
    assert {r.score for r in toxicity.toxicity_scores(unseen, unfit).collect()} == {0.0}


def test_network_gradients():
    rng, net = np.random.default_rng(0), toxicity.Network()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x, y, w = rng.standard_normal((7, 5, toxicity.INPUTS)), np.array([0, 1, 1, 0, 1.0]), np.ones(5)

    def loss() -> float:
        z = net.logits(net.weigh(x))
        return float(np.mean(np.log1p(np.exp(z)) - y * z))

    for name, gradient in net.gradients(x, y, w).items():
        at, kept = (0,) * net.p[name].ndim, net.p[name].copy()
        sides = []
        for step in (0.02, -0.02):
            net.p[name] = kept.copy()
            net.p[name][at] += step
            sides.append(loss())
        net.p[name] = kept
        assert abs((sides[0] - sides[1]) / 0.04 - gradient[at]) < 2e-3


def test_language_of_unseen_texts(marked, docs, texts):
    seen, unseen = marked
    model = language.fit_documents(seen)
    right = language.languages(unseen, model).join(unseen, "doc_id").where("lang = lang_pred").count()
    assert right == unseen.count()
    got = {r.doc_id: r for r in language.languages(docs, model).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (110, 111, 112))
    none = language.fit_documents(seen.where("false"))
    assert language.languages(unseen, none).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned(spark, marked):
    rng = random.Random(5)
    seen = marked[0].select("doc_id", "text", "lang")
    rare = [(1000 + i, prose(rng, 60, "qwo zvi xny jju"), "cc") for i in range(6)]
    model = language.fit_documents(seen.union(spark.createDataFrame(rare[:3], seen.schema)), rows=30)
    assert model.languages == ["aa", "bb", "cc"] and model.predict([t for _, t, _ in rare])[0] == ["cc"] * 6


def test_every_language_has_a_landmark():
    rng = random.Random(6)
    alphabet = [chr(0x4E00 + i) for i in range(900)]
    names = [f"l{k:03}" for k in range(150)]
    text = lambda k: "".join(rng.choices(alphabet[6 * k : 6 * k + 6], k=80))
    model = language.fit([text(k) for k in range(150) for _ in range(2)], [n for n in names for _ in range(2)])
    assert model.predict([text(k) for k in range(150)])[0] == names


def test_rules_are_learned_and_applied(marked):
    seen, unseen = marked
    learned = rules.learn_documents(seen, seen)
    kept = rules.measured(unseen).withColumn("kept", rules.verdict(learned))
    assert learned and kept.where("kept = (quality = 1)").count() == unseen.count()
    assert rules.learn_documents(seen, seen.where("false")) == []


def test_sample_is_bounded_and_stable(marked):
    seen, _ = marked
    pick = lambda: sorted(r.id for r in labelled.labelled_sample(seen, seen, "quality", 50).collect())
    assert len(pick()) == 50 and pick() == pick()
