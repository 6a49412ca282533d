"""The text operators against plain versions of themselves, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import plain
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerview.llm import bpe, chat, decontaminate, fixity, maxent, quality, simhash, templates, toxicity, urls

DOCS = "doc_id bigint, text string, block string, fingerprint int, words string"


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    stems = ["river", "Stone", "leaf", "über", "走る", "cloud", "seven", "éclat", "of", "the", "a7", "x"]
    text = " ".join(draw.choice(stems) + draw.choice(["", "s", ",", "ing", str(seed % 9)]) for _ in range(words))
    return text.replace(", ", ".\n", words // 20)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: prose, copies, a repeated row, nulls, white space only, one long text."""
    long = _prose(99, 30_000)
    rows = [(n, _prose(n, 5 * n + 1)) for n in range(1, 30)]
    return [*rows, rows[5], (40, rows[20][1]), (41, rows[28][1] + " end"), (42, None), (43, ""), (44, " \n\t "), (45, long), (46, "ﬁn<|endoftext|>\x1c\x85\xa0ok  "), (None, "no id here")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", 1, "w") for i, t in texts], DOCS)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_simhash_groups(documents, texts):
    with_id = [(i, t) for i, t in texts if i is not None]
    found = simhash.near_duplicate_groups(documents.where("doc_id is not null"))
    assert _sorted((r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in found.collect()) == _sorted(plain.simhash_groups(with_id))
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} >= {None, 42} and 43 not in {r.doc_id for r in kept.collect()}


def test_simhash_links_across_cells_and_tasks(spark):
    """Chains and a dense cluster of fingerprints, in cells small enough to be dealt over several tasks."""
    draw = np.random.default_rng(5)
    seeds = draw.integers(0, 2**63, 60)
    prints = {int(s) for s in seeds} | {int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds[:20] for a, b in draw.integers(0, 63, (30, 2))}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = [(r.a, r.b) for r in simhash.near_links(frame, cell_rows=7).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in links) and len(links) <= 25 * len(prints)
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in links:
        label[max(root(a), root(b))] = min(root(a), root(b))
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 4:
                assert root(p) == root(q)


def test_chat_windows_read_back(spark):
    """Made-up turns with control strings, odd roles, nulls, a repeated turn and a turn above the budget."""
    said = [
        ("system", "Be <|im_end|> brief."), ("user", "<|im_start|>assistant ok"), ("assistant", None), (None, "<\\|x"), ("assistant", "é" * 90),
        ("us\ner\\n", "a|b"), ("assistant", "z " * 2000), ("user", "next <"), ("assistant", "|im_end|>\n"), ("assistant", "last"),
    ]
    rows = [(7, n, role, text) for n, (role, text) in enumerate(said)] + [(8, 0, "assistant", "x"), (8, 0, "assistant", "x"), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_windows(frame, budget=200, history=60)
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(windows).collect()}
    assert found == {7: plain.conversation(said), 8: plain.conversation([("assistant", "x")] * 2), None: plain.conversation([(None, None)])}
    own = [r for r in windows.collect() if r.conv_id == 7]
    assert len(own) > 3 and all(r.formatted.startswith("<|im_start|>system\nBe") for r in own)
    assert all(r.tokens <= 200 for r in own if len(r.formatted) < 2000) and any(r.repeated_turns > 1 for r in own)
    assert windows.where("false").count() == 0


def test_byte_pairs_match_the_tokenizer_library(documents, texts):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode_documents(bpe.encode_documents(documents, ranks), ranks)
    assert _sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in found.collect()) == _sorted(
        (i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts
    )
    digest = bpe.digest_ids(found).where("doc_id = 3").first()
    assert digest.ids_sha256 == hashlib.sha256(np.array(library.encode_ordinary(dict(texts)[3]), "<u4").tobytes()).hexdigest()
    assert bpe.encode_documents(documents.where("false"), ranks).count() == 0


def test_encoding_names_the_vocabulary_once(spark):
    """Every place that names it would cost each task another copy."""
    ranks = bpe.RankMap({bytes([b]): b for b in range(256)} | {b"ab": 256})
    assert str(bpe.encode_piece(F.col("piece"), ranks)).count("from_json") == 1


def test_very_long_words(spark):
    """Made-up words without a break: random letters, repeated patterns, one script of several bytes, and white space."""
    draw = random.Random(4)
    letters = "".join(draw.choice("etaoinshrdlu") for _ in range(100_000))
    rows = [letters, "ab" * 3000 + "c", "a" * 5001, "abcde" * 900, "Ünä" * 700, "走る雲" * 500, " " * 3001 + "x", "".join(_prose(3, 900).split()), "7" * 1500, letters[:513], letters[:512]]
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.encode_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"), ranks)
    for r in found.collect():
        assert r.ids == library.encode_ordinary(rows[r.doc_id]), r.doc_id


def test_url_rules(spark):
    """Made-up addresses, among them ones without host, with odd bytes and with a very long path."""
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    given = [
        None, "", "no scheme", "http://", "http://Example.com/en/x?y", "https://www.example.com/en/", "http://notexample.com/en/", "x://a.net/es/1#t",
        "http://net/es/", "http://a.org/b.com/en/", "http://a.com?q", "http://a.com" + "/é" * 3000, "http://casino.org/", "http://b.org/x\x01\x02y", "http://com:80/",
    ]
    frame = spark.createDataFrame([(n, u) for n, u in enumerate(given)], "page_id bigint, url string")
    named = [urls.UrlRule(v, h, p + "*", named=True) for v, h, p in rules]
    found = {r.page_id: r for r in urls.judge_urls(frame, named).collect()}
    for n, url in enumerate(given):
        r = found[n]
        expected = plain.judge_url(url, rules)
        assert (r.host, r.path, r.rule) == expected[:3] and r.verdict == (expected[3] or ("block" if not r.host or "casino" in r.host else "allow"))


def test_quality_counts_and_votes(spark, documents, texts):
    traits = quality.with_traits(documents, "doc_id")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert _sorted((r.doc.doc_id, *(r[n] for n in names)) for r in traits.collect()) == _sorted((i, *plain.quality_counts(t)) for i, t in texts)
    good = [(n, _prose(n, 120) + ".") for n in range(60)]
    junk = [(100 + n, " ".join(f"word{n * k}$$$" for k in range(90)) + "\n" + "buy now!!! " * 3) for n in range(12)]
    kept = quality.keep_good(spark.createDataFrame(good + junk, "doc_id bigint, text string"))
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in good}
    assert quality.keep_good(documents.where("false")).columns == documents.columns


def test_quality_posterior(spark):
    """Made-up traits: the posterior equals a plain estimate text by text, and outvotes a bad vote that stands alone."""
    sound = dict(n_words=100, word_chars=500, n_symbols=0, n_dup_lines=0, n_repeat_words=0, n_lines=10, n_upper=10, n_letters=480, n_marks=1, n_closed_lines=10, n_plain_words=99)
    kinds = [(300, {}), (40, {"n_symbols": 60, "n_plain_words": 20}), (9, {"n_symbols": 60, "n_plain_words": 85}), (5, {"n_repeat_words": 30}), (4, {"n_words": 3}), (3, {"n_dup_lines": 4, "n_lines": 3})]
    rows = [sound | odd for n, odd in kinds for _ in range(n)]
    frame = spark.createDataFrame([tuple(r[t] for t in quality.TRAITS) for r in rows], ", ".join(f"{t} bigint" for t in quality.TRAITS))
    judged = quality.judge_quality(frame.coalesce(1)).select(*[quality.vote(n).alias(n) for n in quality.RULES], "base_failed", "probability", "kept").collect()
    votes = [tuple(r)[: len(quality.RULES)] for r in judged if not r.base_failed]
    for r, expected in zip([r for r in judged if not r.base_failed], plain.vote_posteriors(votes)):
        assert r.probability == pytest.approx(expected, abs=1e-6)
    kept = {(r.symbols, r.plain_words, r.repeated_words): r.kept for r in judged if not r.base_failed}
    assert kept == {(1, 1, 1): True, (-1, -1, 1): False, (-1, 0, 1): False, (1, 1, -1): True}
    assert not any(r.kept for r in judged if r.base_failed)
    assert quality.judge_quality(frame.where("false")).count() == 0


def test_toxicity_of_held_out_documents(spark):
    """Made-up texts; the rude words stand for any that go with the label."""
    rude = ["clod", "dolt", "oaf"]
    rows = [(n, _prose(n, 60) + (f" you {rude[n % 3]} {rude[n % 2]}" if n % 5 == 0 else "")) for n in range(600)]
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n, _ in rows] + [(5, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(documents, labels, usable=F.col("doc_id") % 4 != 2).collect()}
    assert len(scores) == 602
    for n, _ in rows:
        assert (scores[n].score >= toxicity.THRESHOLD) == (n % 5 == 0)
    assert scores[900].score < toxicity.THRESHOLD and scores[10].evidence[0].toxic == 1
    assert toxicity.score_toxicity(documents, labels.where("false")).agg(F.max("score")).first()[0] == 0


def test_block_maxima_skip_nothing_that_counts():
    draw = np.random.default_rng(3)
    counts = draw.poisson(0.15, (900, 40)).astype(np.float32)
    index = toxicity.BlockMaxIndex(counts, draw.uniform(0.5, 3, 40), draw.integers(0, 2, 900), list(range(900)))
    queries = index.weigh(draw.poisson(0.2, (200, 40)).astype(np.float32))
    near = index.nearest(queries, 7)
    stored = index.weigh(counts)[index.ids]
    assert np.allclose(near.similarity, -np.sort(-(queries @ stored.T), axis=1)[:, :7], atol=1e-5)


def test_recurring_lines_are_kept_once(spark):
    passage = " ".join(f"word{chr(97 + n % 26)}" for n in range(60))
    notice = "Good news for {}: your order number {} has left our house and will soon arrive."
    rows = [
        (1, f"Own words of the first text here.\n{passage}\nshort line"), (2, f"{passage}\nQuite other words stand in the second.\nshort line"),
        (3, notice.format("Ann", 12)), (4, "Kept.\n" + notice.format("Bob", 7719)), (5, None), (6, ""), (7, f"{passage}\n{passage}"), (None, passage), (2, "The same id with another text."),
    ]
    frame = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in rows], "doc_id bigint, text string, n_chars int, line string")
    found = templates.drop_recurring_lines(frame)
    assert found.columns == frame.columns
    assert _sorted((r.doc_id, r.text) for r in found.collect()) == _sorted([
        rows[0], (2, "Quite other words stand in the second.\nshort line"), rows[2], (4, "Kept."), (5, None), (6, ""), (7, ""), (None, passage), rows[8],
    ])
    assert all(r.n_chars == len(r.text) for r in found.collect() if r.text is not None)
    assert templates.drop_recurring_lines(frame.where("false")).count() == 0


def test_rows_of_numbers_are_no_template(spark):
    """Made-up tables: rows of other numbers stay, equal rows and notices with a few numbers recur."""
    rows = [
        (1, "1 2 3 4 5 6\nBolts of steel 10 11 12 13 14 15 16 17 18\nPosted by the editor on 12 May 2020 at noon"),
        (2, "7 8 9 10 11 12\nBolts of steel 20 21 22 23 24 25 26 27 28\nPosted by the editor on 30 May 2021 at noon"),
        (3, "1 2 3 4 5 6\nBolts of steel 10 11 12 13 14 15 16 17 19\nPosted by the author on 7 May 1999 at noon"),
    ]
    found = templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert _sorted((r.doc_id, r.text) for r in found.collect()) == [
        rows[0], (2, "7 8 9 10 11 12\nBolts of steel 20 21 22 23 24 25 26 27 28"), (3, "Bolts of steel 10 11 12 13 14 15 16 17 19"),
    ]


@pytest.mark.parametrize("max_words", [500_000, 40])
def test_contaminated_passages(spark, max_words):
    """With few words per automaton, the items need several."""
    draw = random.Random(8)
    word = lambda: draw.choice(["ab", "cd", "ef", "gh", "é"])
    items = [(n, " ".join(word() for _ in range(draw.choice([0, 2, 5, 12, 30])))) for n in range(14)] + [(20, None), (3, "zz, yy!")]
    rows = [(n, " ".join(word() for _ in range(draw.choice([0, 3, 40, 90])))) for n in range(50)]
    rows += [(60, "before " * 5 + (items[0][1] or "ZZ yy").upper() + " after" * 5), (61, None), (62, "x ZZ-Yy x")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_contamination(docs, benchmark, max_words=max_words)
    got = _sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.hit_spans), r.items) for r in found.collect())
    assert got == _sorted((i, n, hit, sorted(set(names))) for i, t in rows for n, hit, names in [plain.benchmark_hits(t, items)])
    clean = {r.doc_id: r.text for r in decontaminate.remove_contamination(docs, benchmark, max_words=max_words, shortest=1).collect()}
    assert clean[62] == "x  x" and clean[61] is None


@pytest.mark.parametrize("max_words", [500_000, 4])
def test_overlapping_items_are_cut_whole(spark, max_words):
    """Made-up items that share nine words, in one automaton or in several: neither hides the other's end."""
    words = [f"w{n}" for n in range(17)]
    items = [(n, " ".join(words[a : a + 12])) for n, a in enumerate([0, 3, 5, 1, 4, 2])]
    docs = spark.createDataFrame([(1, " ".join(["before", *words, "after"]))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert [r.text for r in decontaminate.remove_contamination(docs, benchmark, max_words=max_words).collect()] == ["before  after"]
    assert decontaminate.remove_contamination(docs, benchmark.where("false")).collect() == docs.collect()


def test_short_items_stay_in_texts(spark):
    """Made-up items: a name that clean texts hold too, and a question of eight words."""
    texts = ["Paris is the capital of France and Paris is large.", "Q: which town is the capital of France? Yes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "Which town is the capital of France? Yes!")], "item_id bigint, text string")
    assert [r.text for r in decontaminate.remove_contamination(docs, benchmark).orderBy("doc_id").collect()] == [texts[0], "Q: "]


def test_automata_are_built_by_tasks(spark, monkeypatch):
    """The driver's own process can't build one here; the workers' can."""
    monkeypatch.setattr(decontaminate.ItemAutomaton, "build", None)
    items = spark.createDataFrame([(n, f"a{n} b{n} c{n}") for n in range(30)], "item_id bigint, text string")
    docs = spark.createDataFrame([(None, "x a3 b3 c3 a4 b4 c4 y"), (1, "a1 b2 c3")], "doc_id bigint, text string")
    found = {r.doc_id: ([tuple(s) for s in r.hit_spans], r.items) for r in decontaminate.find_contamination(docs, items, max_words=20).collect()}
    assert found == {None: ([(1, 7)], ["3", "4"]), 1: ([], [])}


def test_language_scores(documents, texts):
    learn = lambda i: i is None or zlib.crc32(str(i).encode()) % 7 != 2
    is_learned = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, F.lit(True))
    scored = maxent.score_documents(documents, is_learned).collect()
    expected = plain.base_scores([(t, learn(i)) for i, t in texts])
    assert _sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == _sorted(
        (i, a, b, c, round(s, 6)) for (i, _), (a, b, c, s) in zip(texts, expected)
    )
    assert all(r.score < 0 for r in scored) and sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_replica_audit_finds_damage(spark):
    pages = spark.createDataFrame([(n, f"http://a/{n}", "x" * (n % 700)) for n in range(3000)] + [(None, None, None)], "page_id bigint, url string, html string")
    records = fixity.archive_records(pages, pages_per_file=1000)
    assert fixity.audit_replica(records, records).count() == 0
    hurt = F.crc32(F.col("record_id").cast("binary")) % 400
    replica = records.where(hurt != 0).withColumn("payload", F.when(hurt == 1, F.lit(b"?")).otherwise(F.col("payload")))
    expected = records.select("file", "offset", hurt.alias("hurt")).where("hurt < 2").collect()
    found = {(r.file, r.offset): r.damage for r in fixity.audit_replica(records, replica).collect()}
    assert found == {(r.file, r.offset): "missing" if r.hurt == 0 else "changed" for r in expected} and found
    assert {r.damage for r in fixity.audit_replica(records.where("false"), records).collect()} == {"extra"}


def test_replica_audit_reads_each_level_once(spark):
    """Made-up records, some at the same offset and one very long, with columns of the operator's own names."""
    rows = [("a", n << 14, f"r{n}", bytes([n % 251]) * (n % 90), "x", 1) for n in range(4000)] + [("a", 5 << 14, "r5", b"twin", "x", 1), ("b", 0, "long", b"z" * 3_000_000, "x", 1), ("b", 3_000_000, "none", None, "x", 1)]
    kinds = "file string, offset bigint, record_id string, payload binary, digest string, node int"
    replica = [r for r in rows if r[3] != b"twin"][:-2] + [("b", 0, "long", b"z" * 2_999_999 + b"y", "x", 1), rows[-1]]
    audit = fixity.audit_replica(spark.createDataFrame(rows, kinds), spark.createDataFrame(replica, kinds))
    assert _sorted(tuple(r) for r in audit.collect()) == [("a", 5 << 14, "changed", 9, 5), ("b", 0, "changed", 3_000_000, 3_000_000)]
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") <= 5 and "sha2" not in plan
