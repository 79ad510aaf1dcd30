"""Corpus operators on small rows, against brute force, exact round trips and public libraries."""

from __future__ import annotations

import itertools
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from basketlens.llm.archives import locate_damage, warc_records
from basketlens.llm.byte_bpe import BytePairEncoder, encode_documents, read_ranks
from basketlens.llm.exact_duplicates import EXACT_DUPLICATES_SQL, drop_exact_duplicates, duplicate_groups
from basketlens.llm.hamming_search import nearest_codes, nearest_embeddings, sign_codes
from basketlens.llm.line_dedup import drop_repeated_lines
from basketlens.llm.main_text import extract_main_text, main_text
from basketlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from basketlens.llm.packing import document_pieces, pack, packed_sequences, sum_of_squares
from basketlens.llm.pieces import SPLIT_PATTERN, BatchTokenizer, RememberedPieces
from basketlens.llm.quality import NEIGHBOURS, SHARPNESS, QualityModel, fit_quality, keep_good_documents, score_quality
from basketlens.llm.storage import stored
from basketlens.llm.token_counts import UnigramCounter, count_tokens, scored_vocabulary
from tests.conftest import duckdb_result

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, kept string, component_id string, length string"


def _words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(count)]


def _odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: nulls, empty, very long, tied, repeated and nearly equal ones."""
    base = _words(1, 100)
    near = [*base[:50], "changed", *base[51:]]
    far = [*base[:40], *_words(2, 60)]
    return [
        (5, " ".join(base)), (3, " ".join(near)), (9, " ".join(far)), (7, " ".join(base).upper()), (7, " ".join(base).upper()),
        (8, None), (2, ""), (6, " \n\t "), (4, "one two"), (1, "One\ttwo"), (None, "one two"), (None, None),
        (10, " ".join(_words(3, 30_000))), (11, "A repeated line\nshort\nÉté  é\n a repeated LINE\n"), (12, "a repeated line"),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in _odd_texts()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(docs, nothing):
    rows = _odd_texts()
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    expected = []
    for (doc_id, _), own, found in zip(rows, group, sets):
        ids = [i for (i, _), other in zip(rows, group) if other == own and i is not None]
        lowest = min(ids, default=None)
        expected.append((doc_id, len(found), lowest, doc_id == lowest))
    assert _sorted(near_duplicate_groups(docs).collect()) == _sorted(expected)
    assert near_duplicate_groups(nothing).isEmpty()
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id in (5, 7)").isEmpty()


def test_long_posting_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("basketlens.llm.near_duplicates.BLOCK", 4)
    base = _words(4, 60)
    rows = [(i, " ".join([*base[:i], f"only{i}", *base[i + 1 :]]), "", "", "") for i in range(5, 35)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in found} == {5} and sum(r.kept for r in found) == 1


def test_exact_duplicates(spark, docs, nothing, small_dir):
    found = {(r.doc_id, r.keep_id, r.group_size) for r in duplicate_groups(docs).collect()}
    assert {(5, 7, 3), (7, 7, 3), (8, 8, 3), (2, 8, 3), (None, 4, 2), (None, 8, 3), (1, 1, 1)} <= found
    clashing = docs.withColumns({"digest": F.lit("own"), "id": F.lit("own"), "row": F.lit("own"), "keep_id": F.lit("own")})
    assert {r[5:] for r in drop_exact_duplicates(clashing).collect()} == {("own",) * 4}
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert _sorted(r[0:1] for r in kept.collect()) == _sorted([(i,) for i in (7, 3, 9, 8, 6, 4, 1, 10, 11, 12)])
    assert duplicate_groups(nothing).isEmpty() and drop_exact_duplicates(nothing).isEmpty()
    path = f"{small_dir}/documents.parquet"
    expected = duckdb_result(EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM read_parquet('{path}')"), small_dir)
    assert _sorted(duplicate_groups(spark.read.parquet(path)).toPandas().values.tolist()) == _sorted(expected.values.tolist())


@pytest.mark.parametrize("batches", [1, 2, 6])
def test_repeated_lines_stay_in_the_first_document(docs, nothing, batches):
    rows, owner, last = _odd_texts(), {}, 2**63
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\n\v\f\r").lower()
            owner[key] = min(owner.get(key, last), last if doc_id is None else doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = last if doc_id is None else doc_id
        kept = [x for x in lines if len(x.strip()) < 10 or owner[x.strip(" \t\n\v\f\r").lower()] == own]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert _sorted(drop_repeated_lines(docs, batches).collect()) == _sorted(expected)
    assert drop_repeated_lines(nothing, batches).isEmpty()


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(read_ranks(RANKS))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(
    st.text(max_size=30), st.text("'stremvld 1\n\t!é", max_size=30), st.text("ab", min_size=20, max_size=60),
), min_size=1, max_size=5))
def test_byte_bpe_equals_the_library(encoder, library, texts):
    found = BatchTokenizer(RememberedPieces(encoder.encode)).encode(pa.array(texts))
    assert [x.tolist() for x in found] == [library.encode_ordinary(x) for x in texts]


def test_byte_bpe_round_trip(docs, nothing, library):
    for row in encode_documents(docs, RANKS).join(docs, "doc_id").filter("doc_id <> 7").collect():
        assert row.decoded.decode() == (row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
    assert encode_documents(docs, RANKS).count() == docs.count()
    assert encode_documents(nothing, RANKS).isEmpty()


def test_packing_keeps_every_token(docs, nothing, library):
    placed = pack(stored(document_pieces(docs.filter("doc_id <> 7"), RANKS), "test_pieces")).collect()
    by_document: dict[int, bytes] = {}
    for row in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(by_document.get(row.doc_id, b"")) // 4
        by_document[row.doc_id] = by_document.get(row.doc_id, b"") + row.ids
    for doc_id, text in _odd_texts():
        if doc_id not in (None, 7):
            assert np.frombuffer(by_document[doc_id], "<u4").tolist() == [*library.encode_ordinary(text or ""), 0]
    assert pack(stored(document_pieces(nothing, RANKS), "test_pieces")).isEmpty()


def test_packed_sequences_are_gapless(docs):
    placed = stored(pack(stored(document_pieces(docs, RANKS), "test_pieces")), "test_packed")
    whole = {r.sequence_id: r.ids for r in packed_sequences(placed).collect()}
    for row in placed.collect():
        assert whole[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
    assert sum(map(len, whole.values())) == 4 * placed.agg(F.sum("length")).first()[0]


def test_sum_of_squares_nearly_reaches_the_lower_bound():
    lengths = np.sort(np.random.default_rng(1).integers(1, 1000, 5000))[::-1]
    bins, offsets = sum_of_squares(lengths, 1000)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= 1000 and len(filled) <= 1.01 * lengths.sum() / 1000 + 1
    assert all(offsets[np.flatnonzero(bins == b)[0]] == 0 for b in range(10))


def test_token_counts_equal_the_library(docs, nothing):
    vocabulary = scored_vocabulary(PIECES)
    single_bytes = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *single_bytes, *vocabulary], 0, True))
    library.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex("[ \\t-\\r]+"), "removed"), pre_tokenizers.Metaspace(prepend_scheme="always"),
    ])
    for row in count_tokens(docs, PIECES).join(docs, "doc_id").collect():
        assert row.n_tokens == len(library.encode(row.text or "").ids)
    draw, counter = random.Random(5), UnigramCounter(vocabulary)
    for _ in range(500):
        word = "".join(draw.choices(["a", "the", "ing", "▁", "漢", "ཀ", "😀", "é", "ß", "q"], k=6))
        assert counter.count_all([word])[0] == len(library.encode(word).ids)
    assert counter.count_all(["a𓀀𓀀b"])[0] == 1 + 4 + 4 + 1
    assert count_tokens(nothing, PIECES).isEmpty()


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(6)
    codes = [(i, draw.getrandbits(16)) for i in range(300)] + [(1000 + i, 77) for i in range(40)]
    frame = spark.createDataFrame(codes, "id bigint, code bigint")
    found = nearest_codes(frame, frame.filter("id % 50 = 0"), k=5, bits=16).collect()
    expected = []
    for query, code in codes:
        if query % 50 == 0:
            near = sorted(((code ^ other).bit_count(), i) for i, other in codes if i != query)[:5]
            expected += [(query, rank, i, distance) for rank, (distance, i) in enumerate(near, 1)]
    assert _sorted(found) == _sorted(expected)
    vectors = spark.createDataFrame([(1, [1.0, -1.0]), (1, [1.0, -1.0]), (2, None), (None, [1.0]), (3, [])], "id int, v array<double>")
    assert _sorted(sign_codes(vectors, "id", "v", 2).collect()) == [(1, 1), (3, 0)]
    assert nearest_codes(frame.limit(0), frame.limit(0)).isEmpty()
    few = frame.filter("id < 5")
    assert nearest_codes(few, few.selectExpr("id + 100 as id", "code"), k=5, bits=16).count() == 25
    assert nearest_codes(few, few, k=5, bits=16).count() == 20


@pytest.mark.parametrize("size", [64, 100])
def test_nearest_embeddings_use_every_coordinate(spark, tmp_path, size):
    vectors = np.random.default_rng(7).normal(size=(200, size))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = []
    for query in range(0, 200, 50):
        distances = ((vectors > 0) != (vectors[query] > 0)).sum(axis=1)
        near = sorted((int(d), i) for i, d in enumerate(distances) if i != query)[:10]
        expected += [(query, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    assert _sorted(nearest_embeddings(spark, str(tmp_path)).collect()) == _sorted(expected)


def test_damage_is_located(spark):
    pages = spark.createDataFrame(
        [(i, f"http://example.com/{i}", "x" * (i % 7) * 100) for i in range(400)] + [(None, None, None)],
        "page_id int, url string, html string",
    )
    records = stored(warc_records(pages, "2024-01-01T00:00:00Z", 40_000), "test_records")
    ends = {}
    for row in records.orderBy("archive", "offset").collect():
        assert row.offset == ends.get(row.archive, 0) and row.length == len(row.record)
        ends[row.archive] = row.offset + row.length
    # Deliberately corrupted records for the test.
    bad = F.col("offset") % 11 == 3
    replica = records.withColumn("record", F.when(bad, F.lit(b"broken")).otherwise(F.col("record"))).filter("offset % 13 <> 5")
    found = {(r.archive, r.offset, r.status) for r in locate_damage(records, replica).collect()}
    expected = {(r.archive, r.offset, "missing" if r.offset % 13 == 5 else "damaged")
                for r in records.collect() if r.offset % 13 == 5 or r.offset % 11 == 3}
    assert found == expected and len(ends) > 1
    assert locate_damage(records, records).isEmpty()
    assert locate_damage(records.limit(0), records.limit(0)).isEmpty()


def test_quality_of_held_out_documents(spark, nothing, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    model = fit_quality(documents, labels.filter("doc_id % 3 <> 1"))
    scored = score_quality(documents, model).join(labels.filter("doc_id % 3 = 1"), "doc_id").toPandas()
    assert scored["score"].between(0, 1).all()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    assert score_quality(nothing, model).isEmpty()
    assert keep_good_documents(documents, model).count() == score_quality(documents, model).agg(F.sum("predicted")).first()[0]
    unknown = fit_quality(documents, labels.limit(0))
    assert {(r.score, r.predicted) for r in score_quality(documents, unknown).collect()} == {(0.5, 1)}
    assert score_quality(nothing, fit_quality(nothing, labels.limit(0))).isEmpty()


def test_quality_is_the_vote_of_the_nearest(spark):
    counts = np.random.default_rng(8).poisson(0.05, size=(60, 2048)).astype(np.float32)
    labels = np.arange(60) % 2
    model = QualityModel.fit(counts, labels)
    texts = np.random.default_rng(9).poisson(0.05, size=(20, 2048)).astype(np.float32)
    for text, score in zip(texts, model.score(texts)):
        latent = (np.sqrt(text / text.sum()) * model.weights) @ model.axes
        cosines = sorted(((float(latent @ v / np.linalg.norm(latent)), y) for v, y in zip(model.vectors, labels)), reverse=True)
        votes = [(max(cosine, 0) ** SHARPNESS, y) for cosine, y in cosines[:NEIGHBOURS]]
        assert score == pytest.approx(sum(w * y for w, y in votes) / sum(w for w, _ in votes), abs=1e-4)


def _field(number: int, data: bytes) -> bytes:
    return bytes([number << 3 | 2, len(data)]) + data


def test_unigram_models_keep_their_scores(tmp_path):
    # A made-up unigram model, written piece by piece.
    scores = {"▁": -2.5, "a": -2.0, "b": -2.25, "c": -3.0, "ab": -3.5, "abc": -8.0, "▁a": -3.0, "bc": -4.75, "▁ab": -7.0}
    pieces = [_field(1, _field(1, b"<unk>") + b"\x18\x02")]
    pieces += [_field(1, _field(1, x.encode()) + b"\x15" + struct.pack("<f", score)) for x, score in scores.items()]
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(pieces) + _field(2, b"\x18\x01") + _field(3, b"\x0a\x08identity"))
    assert dict(scored_vocabulary(str(path))) == scores
    model, counter = sentencepiece.SentencePieceProcessor(model_file=str(path)), UnigramCounter(scored_vocabulary(str(path)))
    for word in map("".join, itertools.product("abc", repeat=5)):
        assert counter.count_all([word])[0] == len(model.encode(word))


PAGE = """<head><title>T</title></head><body><header>Site</header><nav><li>Home</nav><div class="cookie-notice">We use
cookies</div>{}<footer>&copy;</footer><script>var a = "</p><p>";</script>"""


@pytest.mark.parametrize("html,text", [
    ("", ""), (PAGE.format(""), ""), ("no markup &amp; 1 < 2", "no markup & 1 < 2"),
    (PAGE.format("<article><h1>Title</h1><p>One\n  <b>two</b>.<p>a<div class=ad>Buy</div><form>Mail</form></article>"), "Title One two. a"),
    (PAGE.format("<main><p>" + "long text " * 20 + "</p><p>End.</p></main><div id=comments><article>Nice</article></div>"),
     "long text " * 20 + "End."),
    (PAGE.format("<p>" + "long text " * 20 + "</p><p>End.</p>"), "long text " * 20 + "End."),
    ("<div>" + "long text " * 20 + '</div><article class="comment">Nice</article><div>End.</div>', "long text " * 20 + "End."),
    ("<div class=sidebar><article>Another page</article></div><div>" + "long text " * 20 + "End.</div>", "long text " * 20 + "End."),
    ('<article><h1>Title</h1><section id="social-policy"><p>One.</p></section><ul class="widget-list"><li>Two</li></ul>'
     '<p class="reply">Three.</p><p data-id="share">Four.</p><div data-id="share">Five.</div></article>', "Title One. Two Three. Four. Five."),
    ("<div>Home</div><div>News</div><div>" + "long text " * 20 + "End.</div><div>&copy; 2024 Example Ltd. All rights reserved.</div>",
     "long text " * 20 + "End."),
    ('<div><a href="/">Home</a></div><div><a href="/n">News of the day.</a></div><div>Title</div><div>' + "long text " * 20
     + 'End.</div><div>Last.</div><div><a href="/t">Terms of use.</a></div><div>Follow us</div>', "Title " + "long text " * 20 + "End. Last."),
    ("<article>A teaser.</article>" + "<div>Other.</div>" * 3 + "<article><p>" + "long text " * 20 + "</p><p>End</p></article><div>Other.</div>",
     "long text " * 20 + "End"),
    ('<article><svg class="icon"/><p>One <svg viewBox="0 0 9 9" /> two<svg><text>x</text></svg></p></article>', "One two"),
])
def test_main_text(html, text):
    assert main_text(html) == text


ADVERTS = '<div class="ad"><p>Buy</p><p>this</p><p>now</p><p>!</p></div>'


@pytest.mark.parametrize("headline", ["<h1>Title</h1>", "<div>Title</div>", f"<h1>Title</h1><p>By me</p>{ADVERTS}<h2>Part</h2>"])
def test_main_text_between_adverts(headline):
    text = "long text " * 20
    page = PAGE.format(f"{headline}{ADVERTS}<p>{text}</p>{ADVERTS}<p>Short.</p>{ADVERTS}<p>{text}</p>{ADVERTS}<p>End.</p>")
    title = "Title By me Part" if "Part" in headline else "Title"
    assert main_text(page) == f"{title} {text}Short. {text}End."
    assert main_text(PAGE.format(f"<div>Skip</div>{ADVERTS}<h1>Title</h1><p>{text}</p>")) == f"Title {text}".strip()


@pytest.mark.parametrize("wrapper", [
    'div class="content-sidebar-wrap"', 'div class="page has-sidebar"', 'div class="post with-comments"',
    'div class="post comments-open"', "form id=page",
])
@pytest.mark.parametrize("element", ["main", "article", "div"])
def test_main_text_in_marked_wrappers(wrapper, element):
    text = "long text " * 20 + "End."
    comments = "<div id=comments>" + "<p>A comment that is long enough to be read.</p>" * 20 + "</div>"
    inner = f'<{element}><p>{text}</p></{element}><div class="sidebar">Latest posts</div>{comments}'
    assert main_text(PAGE.format(f"<{wrapper}>{inner}</{wrapper.split()[0]}>")) == text


def test_main_text_of_null_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p>x")], "page_id int, url string, html string")
    assert _sorted(extract_main_text(pages).collect()) == _sorted([(1, None, "", 0), (None, "u", "x", 1)])
    assert extract_main_text(pages.limit(0)).isEmpty()
