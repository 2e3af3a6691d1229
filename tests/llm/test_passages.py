import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    rows_of,
    read_sample_rows,
    make_text_batch,
    with_conflicting_columns,
)
from tripdock.llm import Chunker, passages, remove_repeated_passages
from tripdock.llm.queries import documents_without_repeats


def compute_expected_boundaries(data, chunker):
    boundaries, hashes, last_candidate = [0], [0], 0
    min_length = max(chunker.min_bytes, 16)
    max_length = max(chunker.max_bytes // 2, min_length)
    for end, byte in enumerate(data, start=1):
        hashes.append(((hashes[-1] << 1) + int(passages._GEAR_TABLE[byte])) & 0xFFFF)
        is_candidate = end >= 16 and hashes[-1] >> (16 - chunker.mask_bits) == 0
        if (
            is_candidate
            and end - last_candidate >= chunker.min_bytes
            or end == len(data)
        ):
            is_too_long = end - boundaries[-1] > chunker.max_bytes
            while is_too_long and end - boundaries[-1] > max_length:
                search_window = range(
                    boundaries[-1] + min_length, boundaries[-1] + max_length + 1
                )
                boundaries.append(min(reversed(search_window), key=hashes.__getitem__))
            boundaries.append(end)
        last_candidate = end if is_candidate else last_candidate
    return boundaries


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=200) | st.sampled_from(["a" * 700, generate_text(0, 150)]),
        max_size=5,
    ),
    st.sampled_from([Chunker(), Chunker(5, 40, 90), Chunker(2, 3, 20)]),
)
def test_batch_chunk_boundaries_match_per_text_rolling_hash(strings, chunker):
    batch = make_text_batch(strings)
    boundaries_per_text = [
        compute_expected_boundaries(text.encode(), chunker) for text in strings
    ]
    expected = {
        0,
        *(
            start + pos
            for start, boundaries in zip(batch.offsets, boundaries_per_text)
            for pos in boundaries
        ),
    }
    assert chunker.cuts(batch).tolist() == sorted(expected)


def test_insertion_only_affects_nearby_chunk_boundaries():
    text = generate_text(0, 2000)
    before, after = (
        set(Chunker().cuts(make_text_batch([t])).tolist())
        for t in (text, "new " + text)
    )
    assert len({boundary + 4 for boundary in before} - after) <= 2


@pytest.mark.parametrize("partitions", [1, 4])
def test_keeps_repeated_passage_only_in_first_document(spark, partitions):
    passage = generate_text(0, 51)
    prefixes = [f"{generate_text(n, n)} head{n:03}" for n in range(1, 41)]
    suffixes = [f"{n:03}tail {generate_text(100 + n, 30)}" for n in range(1, 41)]
    texts = [
        f"{prefix} {passage}\n{suffix}" for prefix, suffix in zip(prefixes, suffixes)
    ]
    result = remove_repeated_passages(make_docs_df(spark, texts, partitions))
    expected = [
        texts[0],
        *(f"{prefix} {suffix}" for prefix, suffix in zip(prefixes[1:], suffixes[1:])),
    ]
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(expected))


def test_detects_periodic_text_at_any_offset(spark):
    periodic_texts = [
        " ".join([word] * 60) for word in ("the", "spam", "again", "buy now")
    ]
    texts = [
        f"{'x' * (n + 1)} {passage} {n}" for passage in periodic_texts for n in range(5)
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_docs_df(spark, texts)), "doc_id", "text"
    )
    words_removed = [len(texts[n].split()) - len(text.split()) for n, text in actual]
    assert [count >= 50 for count in words_removed] == [
        False,
        True,
        True,
        True,
        True,
    ] * len(periodic_texts)
    assert words_removed[::5] == [0] * len(periodic_texts)


def test_detects_passage_whose_fragments_appear_in_earlier_documents(spark):
    texts = []
    for seed in range(20):
        passage = generate_text(seed, 51).split()
        texts += [f"# {' '.join(passage[1:25])} #", f"# {' '.join(passage[26:-1])} #"]
        texts += [f"{marker} {' '.join(passage)} {marker}" for marker in "AB"]
    result = remove_repeated_passages(make_docs_df(spark, texts))
    expected = ["B B" if text.startswith("B") else text for text in texts]
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(expected))


def test_preserves_short_and_intra_document_repeats(spark):
    short = generate_text(0, 49)
    long = generate_text(1, 90)
    texts = [f"a {short} b", f"c {short} d", f"{long} and {long}"]
    assert collect_sorted_rows(
        remove_repeated_passages(make_docs_df(spark, texts))
    ) == [(n, text, []) for n, text in enumerate(texts)]


def test_edited_copy_retains_only_inserted_text(spark):
    prefix = generate_text(0, 80)
    suffix = generate_text(1, 70)
    result = remove_repeated_passages(
        make_docs_df(spark, [f"{prefix} {suffix}", f"{prefix} INSERTED {suffix}"])
    )
    [[text, spans]] = result.filter("doc_id = 1").select("text", "removed").collect()
    assert (text, spans[0], len(spans)) == ("INSERTED", (0, len(prefix.encode())), 2)


def test_filtering_result_evaluates_udf_only_once(spark):
    changed_df = remove_repeated_passages(make_docs_df(spark, ["x"])).filter(
        "size(removed) > 0"
    )
    assert get_executed_plan(changed_df).count("EvalPython") == 1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(0, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, text), (21, text), (None, text)] * 2,
        (21, "own"),
    ]
    docs = with_conflicting_columns(
        rows_of(spark, rows), "found_id", "start", "a.b", "removed"
    )
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    expected = [(n, "" if (n, t) == (21, text) else t) for n, t in rows]
    assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(
        rows_of(spark, expected)
    )
    assert collect_sorted_rows(result.select("found_id", "start").distinct()) == [
        ("mine", "mine")
    ]
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()


def test_sample_corpus_is_consistent_with_brute_force_ngram_search(spark, data_root):
    rows = sorted(
        read_sample_rows(data_root / "sf0.01", "documents"),
        key=lambda row: row["doc_id"],
    )

    def find_docs_with_repeats(texts, ngram_size):
        first_doc_by_ngram, doc_ids = {}, set()
        for doc_id, text in texts:
            words = text.split(" ")
            ngrams = (
                hash(tuple(words[n : n + ngram_size]))
                for n in range(len(words) - ngram_size + 1)
            )
            if {first_doc_by_ngram.setdefault(ngram, doc_id) for ngram in ngrams} - {
                doc_id
            }:
                doc_ids.add(doc_id)
        return doc_ids

    result = (
        documents_without_repeats(spark, str(data_root / "sf0.01"))
        .orderBy("doc_id")
        .collect()
    )
    texts = [(row["doc_id"], row["text"]) for row in rows]
    changed_ids = {row.doc_id for row in result if row.has_repeats}
    assert (
        set()
        < find_docs_with_repeats(texts, 50)
        <= changed_ids
        <= find_docs_with_repeats(texts, 20)
    )
    assert not find_docs_with_repeats([(row.doc_id, row.text) for row in result], 50)
