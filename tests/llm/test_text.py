"""Text operators against plain versions on small texts made up for the tests."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opticart.llm import license_scan, ngram_join, packing, quality, sentencepiece_codec, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = ["", None, "  a b", "a  b ", "\n a\tb", "▁x y", "<s> </s> <|endoftext|>", "a\x00b", "\ufeffa\xa0b 😀\u2028c\x1cd", "aaaa" * 99,
       "abab" * 50, "中文没有空格的句子" * 30, "it's we'll 12 3", "word " * 3000]


def frame(spark, texts, **more):
    rows = [(i, t, "x", *more.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string" + "".join(f", {k} int" for k in more))


def test_sentencepiece_ids_and_texts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000, 7)]
    order = np.random.default_rng(1)
    texts = ODD + ["".join(order.choice(pieces, 12)) for _ in range(300)] + ["".join(order.choice(list("abeth \n"), 40)) for _ in range(300)]
    encoded = sentencepiece_codec.encode_texts(frame(spark, texts), path, decode=True)
    decoded = {r.doc_id: r.decoded for r in sentencepiece_codec.decode_ids(encoded, path).collect()}
    for r in encoded.collect():
        want = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded, decoded[r.doc_id]) == (want, library.decode(want), library.decode(want))
    assert encoded.where("false").count() == 0


def test_packing_places_every_token_once(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ODD + [f"word{i} " * (i * 7 % 900) for i in range(200)]
    packed = packing.pack_pieces(packing.cut_documents(frame(spark, texts), path, keep_ids=True)).collect()
    tokenizer = packing.load_tokenizer(path)
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own[0].doc_tokens == sum(r.length for r in own)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 2048
    assert sum(r.length for r in packed) > 0.93 * 2048 * len(by_sequence)


def test_words_are_encoded_a_few_texts_at_a_time(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, sizes = packing.load_tokenizer(path), []

    class Counted:
        def __getattr__(self, name):
            return getattr(whole, name)

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    monkeypatch.setattr(packing, "load_tokenizer", lambda _: Counted())
    words = [f"word{i}" for i in range(20 * packing.WORDS_AT_ONCE + 1)]
    ids, lengths = packing.encode_words(pa.array(words), path)
    assert sum(sizes) == 21 and max(sizes) <= 16
    ends = np.cumsum(lengths)
    for row in (0, 15999, 16000, 20000):
        assert ids[ends[row] - lengths[row]:ends[row]].tolist() == whole.encode(words[row], add_special_tokens=False).ids


def test_least_squares_find_known_mixtures():
    patterns = packing.window_patterns(8, 3)
    true = np.zeros(patterns.shape[1])
    true[[1, 4]] = 5, 3
    found = packing.non_negative_least_squares(patterns, patterns @ true)
    assert (found >= 0).all() and np.allclose(patterns @ found, patterns @ true)


def brute_components(texts, words=5, percent=80):
    sets = []
    for text in texts:
        found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            met = len(sets[a] & sets[b])
            if met and 100 * met >= percent * (len(sets[a]) + len(sets[b]) - met):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_packed_columns_round_trip():
    for entries in ([[7], [0], [1 << 63], [256]], [[1, 2, 3], [0, 0, 0], [5, 1 << 40, 0], [9, 9, 9]]):
        entries = np.array(entries, np.uint64)
        assert np.array_equal(ngram_join.unpack_entries(ngram_join.pack_entries(entries), 4), entries)


def test_jaccard_groups_equal_brute_force(spark):
    order = np.random.default_rng(3)
    base = [f"w{i}" for i in order.integers(0, 4000, 120)]
    near = []
    for _ in range(60):
        own = list(base)
        for at in order.integers(0, 120, order.integers(0, 7)):
            own[at] = f"v{order.integers(0, 50)}"
        near.append(" ".join(own))
    shared = " ".join(base[:60])
    texts = ODD + near + near[:9] + [shared + " " + " ".join(f"u{x}" for x in order.integers(0, 9000, order.integers(5, 90))) for _ in range(60)] + ["One two", "one TWO", "one"]
    found = ngram_join.jaccard_components(frame(spark, texts), common_least=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_components(texts)
    assert ngram_join.jaccard_components(frame(spark, ["x"]).where("false")).count() == 0


def test_documents_of_crowded_columns_form_crowds(spark):
    sharers = {1: range(40), 2: range(30, 60), 3: (70, 71), 4: (5, 80), 5: range(100, 120)}
    columns = spark.createDataFrame([(gram, i) for gram, ids in sharers.items() for i in ids], "gram long, id long")
    crowds, rest = ngram_join.crowds_and_rest(columns)
    assert {r.id: r.crowd for r in crowds.collect()} == {**dict.fromkeys(range(60), 0), **dict.fromkeys(range(100, 120), 100)}
    assert sorted((r.gram, r.id) for r in rest.collect()) == [(3, 70), (3, 71), (4, 5), (4, 80)]


def test_jaccard_links_between_clusters_are_found_in_crowds(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FEW_SHARERS", 1)
    order = np.random.default_rng(5)
    passages = [" ".join(f"p{i}w{j}" for j in range(40)) for i in range(60)]
    texts = [" ".join(passages[i] for i in order.choice(60, 12, replace=False)) for _ in range(120)]
    texts += [text.replace(passages[i % 60], f"other words {i}") for i, text in enumerate(texts)] + [f"{text} {passages[i % 60]}" for i, text in enumerate(texts)]
    found = ngram_join.jaccard_components(frame(spark, texts), common_least=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_components(texts)


def test_each_licence_template_finds_its_notice_and_no_near_miss(spark):
    # Made-up texts: each notice between other words, whole and with the last word of its key phrase replaced.
    templates = license_scan.NOTICES + license_scan.NAMES + license_scan.SPDX_LINES
    miss = [t.text.replace(t.key, " ".join([*t.key.split()[:-1], "otherwise"])) for t in templates]
    spelled = ["GNU General Public License v3.0", "// SPDX-License-Identifier: GPL-3.0-only", "GPLv2", "Mozilla Public License 2.0"]
    texts = [f"See: {t.text.upper()}, please." for t in templates] + [f"See: {m}, please." for m in miss] + spelled
    found = {r.doc_id: {s.label for s in r.spans if not s.basic} for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    for i, t in enumerate(templates):
        assert t.label in found[i], t
        assert t.label not in found[len(templates) + i], t
    assert [found[2 * len(templates) + i] for i in range(4)] == [{"gpl-3.0"}, {"gpl-3.0"}, {"gpl-2.0"}, {"mpl-2.0"}]


def test_licence_phrases_are_found_at_every_place(spark):
    texts = ODD + ["Under the GNU General  Public-License, version 3. MIT license", "cc by cc by-NC", "the mit. License", "submit license", "Apache", "mİt license"]
    found = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((at, p.label) for p in license_scan.PHRASES for at in range(len(words)) if words[at:at + len(p.text.split())] == p.text.split())
        assert found[i].n_words == len(words)
        assert sorted((s.first_word, s.label) for s in found[i].spans if s.basic) == want
    assert {s.label for s in found[len(ODD)].spans} == {"gpl", "gpl-3.0", "mit"}


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 1
    return docs, labels.where(~held), labels.where(held)


def test_quality_and_toxicity_hold_on_unseen_documents(spark, labelled):
    docs, known, unseen = labelled
    scored = quality.score_quality(docs, quality.fit_quality(docs, known)).join(unseen, "doc_id")
    assert scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97
    graded = toxicity.grade_severity(docs, toxicity.fit_severity(docs, known)).select("doc_id", F.col("toxic").alias("found")).join(unseen, "doc_id")
    rates = {r.toxic: r.rate for r in graded.groupBy("toxic").agg(F.avg(F.col("found").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_classifiers_score_odd_texts_without_labels(spark):
    docs = frame(spark, ODD, quality=1, toxic=0)
    empty = docs.select("doc_id", "quality", "toxic").where("false")
    assert quality.score_quality(docs, quality.fit_quality(docs, empty)).where("score = 0.5").count() == len(ODD)
    assert toxicity.grade_severity(docs, toxicity.fit_severity(docs, empty)).where("NOT toxic").count() == len(ODD)


def test_severity_grows_with_grades():
    texts = pa.array(["plain words here"] * 40 + ["nasty words here"] * 40 + ["nasty vile words"] * 40)
    grades = np.repeat([0, 1, 2], 40)
    model = toxicity.SeverityModel(np.full(1 << toxicity.BITS, -1, np.int32), np.zeros(0), np.zeros(1))
    rows, buckets, _ = toxicity.stem_counts(texts, toxicity.BITS)
    kept = toxicity._telling(rows, buckets, grades > 0, 50)
    model.column[kept] = np.arange(len(kept))
    model.weight, model.thresholds = toxicity._fit_cumulative(*model.features(texts), grades[:, None] > np.arange(2), len(kept), 400, 1e-4)
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.diff(model.above(texts).sum(1)[[0, 40, 80]]) > 0.5).all()
