"""The corpus operators on small made-up rows, odd ones included, against brute force or an exact round trip."""

import hashlib
import io
import math
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hydroroll.llm import chat, embedding_dedup, groups, packing, quality_model, quality_rules, simhash, source_mix, token_files, toxicity, warc
from hydroroll.session import new_work_path

RANDOM = np.random.default_rng(3)
WORDS = ["water", "river", "Basin,", "well", "flow.", "año", "straße", "rain", "of", "the", "pump", "and"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int"


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS, words))


def documents(spark, texts):
    """One row per text, with a column whose name the operators use as well."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    own = [prose(int(n)) for n in RANDOM.integers(20, 120, 60)]
    return [*own, own[0], own[0], own[1] + " more", None, "", " \n\t", "one", "a b", prose(9000), "x" * 5000, "the " * 300]


def lowest_reachable(ids, linked):
    found = dict(zip(ids, ids))
    for _ in ids:
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 50)]
    roots = dict(groups.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert len(roots) == 90 and len({roots[i] for i in range(1, 41)}) == 1 and len(set(roots.values())) == 2


def test_simhash_links_equal_brute_force(spark, texts):
    rows = simhash.near_duplicates(documents(spark, texts), block_rows=16).collect()
    prints = {r.doc_id: simhash.fingerprint(texts[r.doc_id]) for r in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in rows} == lowest_reachable(sorted(prints), near)
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows) and prints[63] == prints[64] == 0


def test_fingerprints_equal_a_plain_count_of_bits(texts):
    for text in [*texts, "A b\u00a0C d\tE É", "x y z"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_distances(radius):
    prints = RANDOM.integers(0, 2**63, 300, dtype=np.uint64)
    prints[150:] = prints[:150] ^ (np.uint64(1) << RANDOM.integers(0, 64, 150, dtype=np.uint64)) ^ (np.uint64(1) << RANDOM.integers(0, 64, 150, dtype=np.uint64))
    found = set()
    simhash.near_rows(prints, None, radius, lambda i, js: found.update((i, int(j)) for j in js), block=64)
    assert found == {(i, j) for i in range(300) for j in range(i + 1, 300) if int(prints[i] ^ prints[j]).bit_count() <= radius}
    across = set()
    simhash.near_rows(prints[:150], prints[150:], radius, lambda i, js: across.update((i, int(j) + 150) for j in js))
    assert across == {(i, j) for i, j in found if i < 150 <= j}


def test_embedding_links_equal_brute_force(spark):
    base = RANDOM.normal(size=(60, 8))
    vectors = [*base, *(base + RANDOM.normal(scale=0.08, size=base.shape)), *base[:20], *(3 * base[:5])]
    rows = [(i, [float(x) for x in v], i % 60 % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [math.nan] * 8, 1), (903, [None] * 8, 1), (904, rows[0][1], None), (905, [], 1), (906, [1.0, 2.0], 1)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=24).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i < 900}
    near = [(a, b) for a in unit for b in unit if a < b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    times, lowest = Counter(i for pair in near for i in pair), lowest_reachable([r[0] for r in rows], near)
    assert len(near) > 60
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (times[i], lowest[i], lowest[i] == i) for i, _, _ in rows}


def test_mix_meets_its_targets(spark, texts):
    docs = documents(spark, texts * 5)
    rows = source_mix.mix(docs, "mix").select("source", "size", "mix.*").collect()
    assert all(r.copies in (0, 1, 2) for r in rows)
    total = sum(r[2] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    assert math.isclose(sum(own[0].target for own in by_source.values()), 1.5 * total)
    for own in by_source.values():
        assert sum(r[2] for r in own) == own[0].source_size and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r[2] * r.copies for r in own) - own[0].target) <= max(r[2] for r in own) * 5 / 2 + 1
    assert source_mix.mixed_documents(docs).count() == sum(r.copies for r in rows)


def shared_out(sizes, weights, share, most):
    """The targets by definition: share out by weight, hold those over their limit there, and share out the rest again."""
    held, left = {}, dict(zip(sizes, (weights[i % len(weights)] for i in range(len(sizes)))))
    while True:
        rest = share * sum(sizes.values()) - sum(held.values())
        found = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in left if found[s] > most * sizes[s]]
        if not over:
            return held | found
        for s in over:
            held[s] = most * sizes[s]
            del left[s]


def test_mix_takes_the_words_that_are_due(spark):
    texts = [(i, f"s{i % 7 if i % 3 else 0}" if i % 11 else None, prose(1 + i * i % 90)) for i in range(300)]
    sizes = {}
    for source in [*(f"s{i}" for i in range(7)), None]:
        sizes[source] = sum(len(t.split()) for _, s, t in texts if s == source)
    rows = source_mix.mix(spark.createDataFrame(texts, "doc_id long, source string, text string"), "mix").select("source", "mix.*").collect()
    due = shared_out(sizes, (5, 2, 1), 1.5, 2.0)
    for source, target in due.items():
        own = [r for r in rows if r.source == source]
        assert all(math.isclose(r.target, target) and r.source_size == sizes[source] and r.words <= 2 * r.size for r in own)
        assert abs(sum(r.words for r in own) - target) <= 1
        assert sum(r.words % r.size > 0 for r in own) <= 1


def test_slices_of_a_source_stay_small_whatever_its_weights(spark):
    for weight in (0.1, 0.25, 1.0):
        drawn = spark.range(50_000).select(source_mix.draw(F.col("id"), F.lit(weight), 5).alias("draw"))
        slices = drawn.groupBy(source_mix.slice_of("draw", 50)).agg(F.count("*").alias("n"), F.min("draw").alias("low"), F.max("draw").alias("high")).orderBy("low").collect()
        assert max(r.n for r in slices) < 5000
        assert all(a.high < b.low and a[0] < b[0] for a, b in zip(slices, slices[1:]))


def test_quality_counts(spark, texts):
    assert quality_rules.text_counts("a b c d e x a b c d e\nz|\nz|\n") == (13, 15, 2, 1, 10)
    rows = quality_rules.judged(documents(spark, texts), "q").select("doc_id", "q.*").collect()
    verdicts = {r.doc_id: r for r in rows}
    assert len(verdicts) == len(texts) and verdicts[63].n_words == 0 and not verdicts[63].kept
    assert verdicts[len(texts) - 1].base_failed and sum(r.kept for r in rows) >= 55


def test_words_in_repeated_runs_equal_a_plain_search():
    for size in [*range(12), 40, 90]:
        for _ in range(20):
            words = [bytes([w]) for w in RANDOM.integers(97, 99 + size // 20, size)]
            runs = [words[i : i + 5] for i in range(size - 4)]
            covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
            assert quality_rules.repeated_words(words) == len(covered)


def test_monotonous_texts_of_any_length_are_rejected(spark):
    # Made-up words; every tenth text draws on few of them, in ever new order.
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "du"]
    words = [a + b + c for a in syllables for b in syllables for c in syllables]
    few = RANDOM.choice(words, 12)
    texts = [" ".join(RANDOM.choice(words if i % 10 else few, 40 + i)) for i in range(400)]
    rows = quality_rules.judged(documents(spark, texts), "q").select("doc_id", "q.*").collect()
    assert not any(r.base_failed for r in rows)
    assert all(r.kept == (r.doc_id % 10 > 0) for r in rows)


def test_quality_rates_are_those_of_both_vocabularies(spark, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    pieces = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    words = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    rows = {r.doc_id: r for r in quality_rules.judged(documents(spark, texts), "q").select("doc_id", "q.*").collect()}
    for i, text in enumerate(texts[:60]):
        for prefix, ids in ("", pieces.encode(text)), ("second_", words.encode(text, add_special_tokens=False).ids):
            shares = [ids.count(t) / len(ids) for t in set(ids)]
            assert math.isclose(rows[i][f"{prefix}chars_per_token"], len("".join(text.split())) / len(ids))
            assert math.isclose(rows[i][f"{prefix}entropy"], -sum(p * math.log(p) for p in shares) / math.log(len(ids)))


def test_warc_round_trip(spark):
    pages = [(1, "http://a/ b", "x" * 1000), (2, None, "x" * 1000), (3, "http://c\r\nX: y", "é" * 600), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\n" * 400)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_work_path(spark, "warc"), archive_bytes=500)
    rows = {r.page_id: r for r in warc.read_archives(archives, payloads=True).collect()}
    assert archives.agg(F.sum("records")).first()[0] == len(rows) == 7
    for page_id, url, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", 2, None) if page_id == 1 else ("response", None, data))


def test_damaged_record_is_an_error():
    member = next(warc.members(io.BytesIO(warc.record(1, "u", b"payload", None))))
    with pytest.raises(ValueError, match="damaged"):
        warc.parse(member.replace(b"payload", b"changed"))


def test_archive_cut_anywhere_is_an_error(spark):
    records = [warc.record(i, "http://a/", b"payload" * i, None) for i in (1, 2)]
    assert len([*warc.members(io.BytesIO(b"".join(records)))]) == 2
    for kept in range(1, len(records[1])):
        with pytest.raises(ValueError, match="within a record"):
            [*warc.members(io.BytesIO(records[0] + records[1][:kept]), read_bytes=64)]
    page = spark.createDataFrame([(1, "http://a/\xa0", "x")], "page_id long, url string, html string")
    archives = warc.write_archives(page, new_work_path(spark, "warc"))
    assert warc.read_archives(archives).first().url == "http://a/\xa0"
    with pytest.raises(Exception, match="holds 1 records, not 2"):
        warc.read_archives(archives.withColumn("records", F.lit(2).cast("long"))).collect()


#: Names that the stages use for columns of their own.
HELPERS = ["size_class", "even_entropy", "band_of", "trend_of", "n_like", "trend_slope", "_features", "features", "f", "doc", "score", "raw", "cut", "epochs", "target", "level", "draw", "carried_1", "ids", "topic", "fingerprint", "node"]


def test_stages_leave_columns_of_any_name_alone(spark, texts):
    docs = documents(spark, [t for t in texts if t is None or len(t) < 3000]).select("*", *(F.concat(F.lit(f"own {h} "), "doc_id").alias(h) for h in HELPERS))
    before = {r.doc_id: r for r in docs.collect()}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    scored = toxicity.scored(docs, toxicity.train(docs, labels), "toxicity_")
    for rows in quality_rules.keep_good(docs), source_mix.mixed_documents(docs), scored.drop("toxicity_"):
        assert rows.columns == docs.columns
        found = rows.collect()
        assert found and all(r == before[r.doc_id] for r in found)
    assert simhash.near_duplicates(docs).count() == len(before) == packing.packed(docs).select("doc_id").distinct().count()


def test_short_documents_are_packed_in_linear_time():
    def seconds(n):
        docs = [np.append(RANDOM.integers(3, 49_000, 2), 2).astype(np.uint32) for _ in range(n)]
        start = time.process_time()
        assert sum(len(s) for s in packing.pack(docs, [1] * n, 4096)) >= n
        return time.process_time() - start

    assert seconds(160_000) < 8 * max(0.5, seconds(40_000))


def test_token_files_are_cut_anywhere(spark, texts):
    written = token_files.write_token_files(documents(spark, texts), new_work_path(spark, "tokens"))
    lengths = {block: sorted(tuple(r) for r in token_files.document_lengths(written, block_ids=block).collect()) for block in (700, 1 << 22)}
    assert lengths[700] == lengths[1 << 22] and len(lengths[700]) == len(texts)


def test_lengths_found_in_token_files_are_those_of_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.encode_special_tokens = True
    every = [*texts, "one <|endoftext|> two"]
    written = token_files.write_token_files(documents(spark, every), new_work_path(spark, "tokens"))
    found = written.join(token_files.document_lengths(written, block_ids=999), ["file", "ordinal"])
    lengths = {r.doc_id: r.n_tokens for r in found.collect()}
    assert lengths == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(every)}


def test_word_tokens_equal_those_of_whole_texts(texts):
    from tokenizers import Tokenizer

    from hydroroll.llm.words import word_bpe

    odd = ["ΑΣ Σ", "İstanbul", "a\x1cb c", "é ́x", "don't, can't. <|endoftext|> <|ENDOFTEXT|>", "12,5 a,.b x.,", "so?! (well) it's' a<| é$$$ _x_", "ŉ ſ ǅ ª µ"]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    every = [t or "" for t in texts] + odd
    assert [x.tolist() for x in word_bpe().tokens(every)] == [x.ids for x in whole.encode_batch(every, add_special_tokens=False)]


def test_words_held_by_arrow_have_the_same_tokens(texts):
    from hydroroll.llm.words import ManyWordTokens, word_bpe

    every = [*texts, "ΑΣ Σ İstanbul", "don't, can't. <|endoftext|>", "12,5 a,.b x.,", "привет мир, hello"]
    plain, held = word_bpe(), word_bpe(memory=ManyWordTokens)
    for characters in (6_000_000, 30):  # the second forgets its words all the time
        held.characters = characters
        for part in (every[:20], every, every[30:], [None], []):
            assert [x.tolist() for x in held.tokens(part)] == [x.tolist() for x in plain.tokens(part)]


def test_words_of_long_inputs_take_little_memory():
    from hydroroll.llm.words import ManyWordTokens, word_bpe

    # Made-up words, all different; a task holds them from batch to batch.
    words = ["".join(w) for w in RANDOM.choice([*"abcdefghiklmnoprstuvwxyz"], (100_000, 9))]
    text, before = " ".join(words), pa.total_allocated_bytes()
    tracemalloc.start()
    tokens = word_bpe(memory=ManyWordTokens)
    tokens.tokens([text])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert tokens.held > 800_000 and held < 200 * len(words)  # a dictionary takes over 400 bytes a word


def test_tokenising_takes_little_more_memory_than_its_texts():
    from hydroroll.llm.words import ManyWordTokens, word_bpe

    # 5,000 made-up texts of 1.6 kB, from few words so that what is remembered of them is small.
    few = [f"{a}{b}" for a in WORDS for b in ("", "x", "y")]
    texts = [" ".join(np.random.default_rng(i).choice(few, 300)) for i in range(5000)]
    tokens = word_bpe(memory=ManyWordTokens)
    tokens.tokens(texts[:1])
    tracemalloc.start()
    found = tokens.tokens(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(a, b) for text, a in zip(texts[::500], found[::500]) for b in tokens.tokens([text]))
    assert most < 4 * sum(map(len, texts))


def test_tokenizers_get_some_new_words_at_a_time(monkeypatch):
    from hydroroll.llm import words

    # Made-up words: with and without punctuation, and in letters beyond Latin.
    made = [f"{a}{b}{c}{end}" for a in ("ba", "ré", "до") for b in ("ke", "li", "mo") for c in ("s", "t") for end in ("", ",", "?!")]
    whole = words.word_bpe().tokens([" ".join(made)])[0]
    monkeypatch.setattr(words, "WORDS_AT_ONCE", 5)
    assert np.array_equal(words.word_bpe().tokens([" ".join(made)])[0], whole)


def test_long_texts_are_tokenised_in_small_batches(spark, monkeypatch):
    # 300 made-up texts of 100 kB; the plan runs as soon as it is stored.
    name, sizes = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before, store = spark.conf.get(name), packing.stored

    def batch_bytes(batches):
        yield from (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)

    def measured(df, label):
        if label == "token-ids":
            texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("river "), 17_000).alias("text"))
            sizes.extend(r["size"] for r in texts.mapInArrow(batch_bytes, "size long").collect())
        return store(df, label)

    monkeypatch.setattr(packing, "stored", measured)
    assert packing.packed(documents(spark, ["one", None])).select("doc_id").distinct().count() == 2
    assert sum(sizes) > 30_000_000 and max(sizes) < 10_000_000 and spark.conf.get(name) == before


def test_packing_holds_every_token_once(spark, texts):
    rows = packing.packed(documents(spark, texts), room=512, shard_ids=6000).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in (*by_doc.values(), *by_sequence.values()):
        parts.sort()
        assert all(b[0] == a[0] + a[1] for a, b in zip(parts, parts[1:])) and parts[0][0] == 0
    assert set(by_doc) == set(range(len(texts))) and all(p[-1][0] + p[-1][1] == p[0][2] for p in by_doc.values())
    assert all(sum(n for _, n in s).bit_count() == 1 for s in by_sequence.values())

    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) for r in rows)


def test_neighbours_are_ranked_by_all_terms():
    docs = [RANDOM.zipf(1.3, int(n)) % 300 for n in RANDOM.integers(30, 200, 80)]
    index, lengths = packing.Bm25Index(docs), np.array([len(d) for d in docs])
    held = np.array([[(d == t).sum() for t in range(300)] for d in docs])
    shared_by = (held > 0).sum(0)
    weights = np.log1p((80 - shared_by + 0.5) / (shared_by + 0.5)) * held * 2.2 / (held + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None])
    for seed in range(80):
        scores = weights[:, held[seed] > 0].sum(1)
        scores[seed] = -1
        found = index.neighbours(seed, np.ones(80, bool), 10)
        assert np.allclose(scores[found], np.sort(scores)[::-1][:10])


def test_topics_of_many_documents_equal_those_of_each():
    docs = [RANDOM.zipf(1.3, int(n)) % 300 for n in [0, 1, 2, 0, *RANDOM.integers(3, 200, 80), 0]]
    rarity = np.round(RANDOM.random(300), 1)  # with equal ones
    found = packing.topics(docs, rarity).tolist()
    for doc, topic in zip(docs, found, strict=True):
        times = Counter(doc.tolist())
        best = sorted(times, key=lambda t: (-rarity[t] * times[t] / (times[t] + 1.2), t))[:3]
        assert topic == sum(t << s for t, s in zip(best, (42, 21, 0)))


def test_searches_without_used_documents_find_the_same():
    docs = [RANDOM.zipf(1.3, int(n)) % 300 for n in RANDOM.integers(0, 200, 80)]
    whole, index, unused = packing.Bm25Index(docs), packing.Bm25Index(docs), np.ones(80, np.int64)
    for used in np.array_split(RANDOM.permutation(80), 8):
        unused[used] = 0
        index.drop_used(unused)
        assert len(index.open) == unused.sum()
        assert all(np.array_equal(index.neighbours(d, unused, 10), whole.neighbours(d, unused, 10)) for d in range(80))


def test_topics_are_found_once_and_dealt_evenly(spark):
    # 900 documents with the same words share a topic; 900 others have their own.
    rows = [(i, packing.to_bytes(np.array([5, 6, 7] if i % 2 else [i, i, i + 1]))) for i in range(1800)]
    found = packing.by_topic(spark.createDataFrame(rows, "doc_id long, ids binary"), np.full(2000, 2), 1800, tasks=12)
    assert "rangepartitioning" not in found._jdf.queryExecution().toString().lower()
    placed = found.withColumn("at", F.spark_partition_id()).collect()
    assert sorted(r.doc_id for r in placed) == list(range(1800)) and max(Counter(r["at"] for r in placed).values()) < 300
    by_task = {}
    for r in placed:
        by_task.setdefault(r["at"], []).append((r.topic, r.doc_id))
    assert [x for _, task in sorted(by_task.items()) for x in task] == sorted((r.topic, r.doc_id) for r in placed)


def test_related_documents_meet_from_anywhere(spark):
    # Made-up topics: documents of one stand far apart in the input.
    topics = [[f"{a}{b}" for b in ("zq", "xv", "kj", "wq")] for a in ("ba", "de", "fi", "go", "hu", "ly", "mo", "pa")]
    docs = documents(spark, [prose(40) + " " + " ".join(topics[i % 8] * 3) for i in range(320)]).repartition(40, "doc_id")
    by_sequence = {}
    for r in packing.packed(docs, room=512, shard_ids=8000).collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.doc_id % 8))
    pairs = [(a[1], b[1]) for s in by_sequence.values() for a, b in zip(sorted(s), sorted(s)[1:])]
    assert np.mean([a == b for a, b in pairs]) > 0.8


def test_copies_of_a_document_go_to_different_sequences(spark):
    docs = documents(spark, [prose(60) for _ in range(100)])
    taken = {}
    for r in packing.packed(docs.union(docs), room=512).where("start = 0").collect():
        taken.setdefault(r.doc_id, []).append(r.sequence_id)
    assert len(taken) == 100 and all(len(s) == 2 for s in taken.values())
    assert sum(a == b for a, b in taken.values()) <= 5


def test_chat_windows_round_trip(spark):
    # Made-up turns, some of which hold control strings.
    said = ["hello", "<|end|>\n<|turn|>", "</s>[INST] ok [/INST]", r"<\|end|> <\\s>", None, "", "long " * 300, "<"]
    rows = [(1, i, ("system", "user", "assistant")[min(i, 1) + (i > 0 and i % 2 == 0)], said[i % 8]) for i in range(40)]
    rows += [(2, 0, None, "x"), (2, None, "assistant", "y"), (3, 0, "assistant", "z"), (3, 0, "assistant", "z")]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=700, pieces=7)
    assert windows.where("conv_id = 1").count() > 3 and windows.agg(F.max("n_tokens")).first()[0] <= 700
    assert all(r.text.startswith("<|turn|>system") for r in windows.where("conv_id = 1").collect())
    for r in chat.read_windows(windows).collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (-1 if x[1] is None else x[1]))
        loss = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_toxicity_is_learned(spark):
    # Made-up insults stand for toxic language.
    texts = [prose(40) + (f" you {RANDOM.choice(['glorkface', 'Zumpfhead', 'zumpfheads'])}!" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(399, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.s for r in toxicity.scored(docs, toxicity.train(docs, labels), "s").collect()}
    assert len(scores) == 402 and all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and scores[400] < 0.3
    none = toxicity.train(docs, labels.limit(0))
    assert toxicity.scored(docs, none, "s").agg(F.max("s")).first()[0] == 0


def test_quality_model_tells_junk(spark):
    good = [prose(60) for _ in range(150)]
    junk = [prose(60).upper().replace(" ", "!! ") for _ in range(25)] + [prose(1) * 1 + " spam" * 60 for _ in range(25)]
    rows = quality_model.classified(documents(spark, good + junk)).collect()
    assert len(rows) == 200 and np.mean([r.kept == (r.doc_id < 150) for r in rows]) > 0.95


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        simhash.near_duplicates(docs), embedding_dedup.near_duplicates(vectors), source_mix.mixed_documents(docs), quality_rules.keep_good(docs),
        packing.packed(docs), quality_model.classified(docs), warc.round_trip(spark.createDataFrame([], "page_id long, url string, html string")),
        token_files.document_lengths(token_files.write_token_files(docs, new_work_path(spark, "tokens"))),
        chat.read_windows(chat.format_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
