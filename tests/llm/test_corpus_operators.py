"""Corpus operators on small made-up rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import base64
import gzip
import os
import random
import sys

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from slicewise.llm import graph_search, jaccard_join, language_id, license_scan, pieces, quality_rules, secret_scan
from slicewise.llm import source_mix, token_index, toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, size string"
ODD_TEXTS = [None, "", " ", "\n\t\n", "a", "a b  c ", "é́ x ▁▁ y", "日本語 🎉\nx", "w " * 5000, "<|endoftext|> x", "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, None, "extra") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", "s", None), (3, "again", "en", "s", None)]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = prose(rng, rng.randint(5, 120), words).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    base = prose(rng, 150, words).split()
    for n in range(40):  # all alike, but only some similar enough to link
        copy = list(base)
        for k in range(n % 9):
            copy[rng.randrange(len(copy))] = f"new{n}-{k}"
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    label = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in texts:  # spread the smallest id along links
        for i, j in links:
            label[i] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_pieces_match_the_library(odd):
    model = pieces.load_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.encode_pieces(odd, model).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect() if r.doc_id not in (None, 3)}
    for r in rows:
        if r.doc_id in texts:
            text = texts[r.doc_id]
            assert r.ids == library.encode(text, add_eos=True) and r.decoded == library.decode(r.ids)
            spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
            plain = [i for i, p in enumerate(r.ids[:-1]) if not library.is_byte(p)]
            assert [(r.starts[i], r.ends[i]) for i in plain] == [spans[i] for i in plain]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
def test_character_map_matches_the_library(rule):
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = normalizer.serialized_normalizer_spec()
    fields = dict(pieces._fields(spec.encode("latin1") if isinstance(spec, str) else spec))
    encoder = pieces.PieceEncoder.__new__(pieces.PieceEncoder)
    encoder.map = pieces.CharacterMap(fields.get(2, b""))
    encoder.prefix, encoder.trim, encoder.escape = fields.get(3, 1), fields.get(4, 1), fields.get(5, 1)
    for text in ["Ａ Ｂ  ｶﾞ ㌔ ½", "İSTANBUL ẞ", "plain  text ", *filter(None, ODD_TEXTS)]:
        assert encoder.normalise(text)[0].decode() == normalizer.normalize(text)


def test_token_files_round_trip(spark, odd, scratch_dir):
    definition = token_index.load_tokenizer()
    library = Tokenizer.from_str(definition)
    token_index.write_tokens(odd, f"{scratch_dir}/tokens", definition, shard_tokens=50)
    rows = sorted(token_index.read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    want = sorted(np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for r in odd.collect())
    assert sorted(bytes(r.ids) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    found = token_index.find_token(spark, f"{scratch_dir}/tokens", 1).count()
    assert found == sum((np.frombuffer(w, "<u4") == 1).sum() for w in want)


def test_wavelet_matrix_rank_and_select():
    ids = np.random.default_rng(0).integers(0, 40, 1500).astype(np.uint32)
    matrix = token_index.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all() and all(matrix.access(i) == ids[i] for i in range(0, 1500, 11))
    for value in (0, 7, 39, 99):
        assert [matrix.select(value, k) for k in range(matrix.rank(value))] == np.flatnonzero(ids == value).tolist()
        assert matrix.rank(value, 513) == (ids[:513] == value).sum()


def test_quality_rules(spark, odd):
    good = "The cat sat on the mat and it was happy with all of that. " * 1 + " ".join(f"the word{i} of" for i in range(40))
    rows = [(1, good), (2, "spam and eggs " * 40), (3, good.replace(" ", " | "))]
    got = {r.row.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[2].base_failed and got[3].failed_rules == ["symbols"]
    assert got[2].n_repeat_words == got[2].n_words == 120
    assert not any(r.kept for r in quality_rules.judge(odd).collect())


def test_mix_meets_targets(spark, odd):
    rows = [(i, "w " * (1 + i % 9), None, "abc"[min(2, i % 7)], None) for i in range(3000)]
    got = source_mix.plan_mix(spark.createDataFrame(rows, DOCUMENT)).toPandas()
    by = got.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert len(got) == 3000 and (by.taken - by.target).abs().max() < 20 and (by.target <= 2 * by.source_size).all()
    assert abs(by.target.sum() - 1.5 * by.source_size.sum()) < 1e-6
    taken = source_mix.take_mix(odd)
    assert taken.columns == odd.columns and source_mix.plan_mix(odd).count() == odd.count()


def test_secrets_in_layers():
    # The credentials below are made up for this test.
    key = "AKIA" + "EXAMPLE0EXAMPLE0"
    packed = base64.b64encode(gzip.compress(f"password = {'z' * 12}".encode())).decode()
    twice = base64.b64encode(f"note {base64.b64encode(f'the key {key} is here'.encode()).decode()}".encode()).decode()
    text = f"é {key} then {packed} and {twice} token%3Dabcdefgh1 secret: token: abcdefghijk"
    plain, hidden = secret_scan.find_secrets(text)
    assert plain == [(2, 22, "access")]
    assert {(text[a:b], k) for a, b, k in hidden} == {(packed, "assign"), (twice, "access"), ("token%3Dabcdefgh1", "assign")}


def test_secrets_in_layers_that_are_not_clean_text(monkeypatch):
    # The credentials below are made up for this test.
    log = b"\x1b[31mfailed\x1b[0m \xe9 token=abcdefgh1 "
    packed, coded = base64.b64encode(gzip.compress(log)).decode(), base64.b64encode(log).decode()
    url = "/find?name=caf%E9&token%3Dabcdefgh1"
    for stretch, secret in ((packed, packed), (coded, coded), (url, "token%3Dabcdefgh1")):
        text = f"see {stretch} there"
        assert [(text[a:b], k) for a, b, k in secret_scan.find_secrets(text)[1]] == [(secret, "assign")]
    # Data that unfolds to many pieces is scanned to its end, also across their edges.
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 1 << 20)
    for size in (3 << 20, (1 << 20) - 8):
        long = base64.b64encode(gzip.compress("é".encode() * (size // 2) + b" token=abcdefgh1 " + b"\n" * (1 << 20))).decode()
        assert secret_scan.find_secrets(long)[1] == [(0, len(long), "assign")]


def test_escaped_secrets_leave_the_rest(spark):
    # The credentials below are made up for this test.
    inner = base64.b64encode(b"the token=abcdefgh1 here").decode()
    cases = {
        "see https://x.org/long/path?a=%20b&token%3dabcdefgh1&c=%20d ok": "see https://x.org/long/path?a=%20b&[assign removed]&c=%20d ok",
        r'{"name":"caf\u00e9","token":"abcd\u0065fgh1","emoji":"\ud83d\ude00"}': r'{"name":"caf\u00e9","[assign removed]","emoji":"\ud83d\ude00"}',
        "x=%2525&token%253Dabcdefgh1&y=1": "x=%2525&[assign removed]&y=1",
        f"q=%20a&data%3D{inner}%26z=1": "q=%20a&data%3D[assign removed]%26z=1",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.text for r in secret_scan.redact_secrets(rows).orderBy("doc_id").collect()] == list(cases.values())


def test_secrets_encoded_inside_longer_runs():
    # The credential below is made up for this test.
    coded = base64.b64encode(b"token=abcdefgh").decode()
    for before in ("", "/", "example/cfg/", "a_b-", "x", "xy", "xyz"):
        text = f"see {before}{coded} there"
        assert [(text[a:b], k) for a, b, k in secret_scan.find_secrets(text)[1]] == [(coded, "assign")]


def test_secrets_in_wrapped_base64(spark):
    # The credentials below are made up for this test.
    rng = random.Random(6)
    words = [prose(rng, 1, "abcdefgh") + str(i) for i in range(900)]
    note = f"{prose(rng, 40, words)} password = {'z' * 12} {prose(rng, 400, words)} token={'y' * 12} {prose(rng, 9, words)}".encode()
    for data in (note, gzip.compress(note)):
        coded = base64.b64encode(data).decode()
        for width, end in ((64, "\n"), (76, "\r\n"), (75, "\n"), (16, "\n  ")):
            wrapped = end.join(coded[i : i + width] for i in range(0, len(coded), width))
            text = f"note:\nbefore\n{wrapped}\n\nafter"
            assert [(text[a:b], k) for a, b, k in secret_scan.find_secrets(text)[1]] == [(wrapped, "assign")]
    clean = secret_scan.redact_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert clean == "note:\nbefore\n[assign removed]\n\nafter"


def test_redaction_keeps_other_columns(odd):
    assert secret_scan.redact_secrets(odd).columns == odd.columns
    assert secret_scan.redact_secrets(odd).count() == odd.count()


def test_languages_held_out(spark, odd):
    rng = random.Random(2)
    letters = {"xa": ["ka", "to", "mi"], "xb": ["shu", "rel", "von"]}
    word = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(rng.randint(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(20)), lang) for i in range(200) for lang in [rng.choice(["xa", "xb"])]]
    model = language_id.fit_languages(spark.createDataFrame(rows[:100], "doc_id long, text string, lang string"))
    found = language_id.identify_languages(spark.createDataFrame(rows[100:], "doc_id long, text string, lang string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: lang for i, _, lang in rows[100:]}
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, model).collect()}
    assert got[0] == got[1] == got[2] == "und"
    assert [lang for lang, _ in model.predict(["½ ²² 12", "½ kato", "kato²"])] == ["und", "xa", "xa"]


def test_toxic_sentence_is_found(spark, odd):
    # Made-up documents: "grumbleface" stands for an insult.
    rng = random.Random(3)
    words = [f"plain{i}" for i in range(40)]
    rows = []
    for i in range(200):
        sentences = [prose(rng, 6, words) for _ in range(5)]
        if i % 3 == 0:
            sentences[2] += " grumbleface"
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.filter("doc_id < 150"))
    for r in toxicity.score_toxicity(docs, model).filter("doc_id >= 150").collect():
        text = rows[r.doc_id][1]
        assert (r.score >= 0.5) == bool(rows[r.doc_id][2])
        assert all("grumbleface" in text[s.start : s.end] for s in r.sentences)
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd, model).collect())


def test_graph_search_recall(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_VECTORS", 400)
    monkeypatch.setattr(graph_search, "LANE_QUERIES", 20)
    x = np.random.default_rng(4).normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + i, x[7].tolist()) for i in range(30)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (None, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = graph_search.usable_vectors(table)
    got = graph_search.nearest(usable, usable.filter("vec_id % 100 = 0")).toPandas()
    every = np.concatenate((x, np.repeat(x[7:8], 30, 0)))
    ids = np.array([*range(1500), *range(5000, 5030)])
    hits = 0
    for query in (q for q in ids if q % 100 == 0):
        gaps = np.sqrt(((every - every[np.flatnonzero(ids == query)[0]]) ** 2).sum(1))
        best = [i for i in ids[np.lexsort((ids, gaps))] if i != query][:10]
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * len(got)
    assert graph_search.nearest(usable.limit(0), usable.limit(0)).count() == 0


def test_license_notices(spark):
    plain = "Some line about the weather and the general public in version 3"
    rows = [(i, f"{plain} {i}\nReleased under the MIT License.\nmore" if i % 5 == 0 else f"{plain} {i}") for i in range(60)]
    rows += [(100, None), (101, "")]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.family) for r in got} == {(i, 1, "mit") for i in range(0, 60, 5)}


def test_license_tags(spark):
    tags = {"Apache-2.0": "apache", "MIT": "mit", "GPL-2.0-only": "gpl", "BSD-3-Clause": "bsd", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-4.0": "cc-by", "MPL-2.0": "mpl"}
    rows = [(i, f"Some line about the weather {i}") for i in range(40)]
    rows += [(100 + i, f"first\n# SPDX-License-Identifier: {tag}\nlast") for i, tag in enumerate([*tags, "Zlib"])]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in got) == [(100 + i, 1, family) for i, family in enumerate(tags.values())]


def test_wrapped_license_notices(spark):
    header = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following\nconditions are met:"
    rows = [(i, f"Some line about the weather {i}.\nAnother one, without a stop\nthat goes on.") for i in range(40)]
    rows += [(100, f"Copyright of someone.\nAll rights reserved.\n\n{header}\n1. One.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = license_scan.find_licenses(docs).collect()
    assert [(r.doc_id, r.line, r.family, r.text) for r in got] == [(100, 3, "bsd", header)]
    assert license_scan.find_licenses(docs.limit(0)).count() == 0
    notices = spark.createDataFrame([(i, "Released under the MIT License.") for i in range(5)], "doc_id long, text string")
    assert license_scan.find_licenses(notices).count() == 5


def test_encoder_remembers_words_in_little_memory():
    encoder = pieces.PieceEncoder(pieces.load_model())
    for start in range(0, 200_000, 10_000):  # made-up words, none of them twice
        text = " ".join(f"w{n}" for n in range(start, start + 10_000))
        assert encoder.encode(text).tolist() == encoder.library.encode(text)
    held = sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in encoder.words.items())
    assert held + sys.getsizeof(encoder.words) < 20e6


def test_pieces_of_random_texts(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("▁▁  ab\n.é日") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: list(r.ids) for r in pieces.encode_pieces(docs).select("doc_id", "ids").collect()}
    assert got == {i: library.encode(t, add_eos=True) for i, t in enumerate(texts)}


def test_token_ids_of_random_texts():
    definition = token_index.load_tokenizer()
    encoder, library = token_index.WordEncoder(definition), Tokenizer.from_str(definition)
    assert encoder.cuts
    rng = random.Random(9)
    parts = ["word", "Word", "İ", "ŉ", "'s", "'S", "it's", ".", ",", '."', "12", "½", "é", "e\u0301", "ß", "×", "<|endoftext|>", "<|", "日本", " ", "\n", "\u00a0", "\x1c", "ǅ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 8))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert list(np.frombuffer(ids, np.uint32)) == library.encode(text, add_special_tokens=False).ids, text


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    model = language_id.fit_languages(empty)
    for result in (
        jaccard_join.near_duplicates(empty), pieces.encode_pieces(empty), quality_rules.judge(empty), source_mix.plan_mix(empty),
        source_mix.take_mix(empty), secret_scan.scan_secrets(empty), language_id.identify_languages(empty, model),
    ):
        assert result.count() == 0


def test_pipeline_stages(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).filter("n_tokens > 0").count() > 0
