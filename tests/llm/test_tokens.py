"""Encoding, decoding and token files against the tokenizer library, over made-up and given texts."""

import random
import zlib

import numpy as np
import pytest

from tidepool.llm import byte_pairs, token_store
from tidepool.llm.byte_pairs import BytePairs, StreamingDecoder, StreamingEncoder
from tidepool.llm.token_store import EliasFano, TokenFileReader
from tidepool.session import new_run_dir

PIECES = ["  ", "\n", "'s", "'re", "thing", "tion", "the", " of", "é", "中", "💩", "1", "22", "!!", "<|endoftext|>",
          "====", "aaaa", " " * 30, "\t", "x", "'"]


@pytest.fixture(scope="module")
def pairs(tokenizer_file):
    return BytePairs.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    made = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    return [*made, "a" * 5000, "=" * 9999, " " * 7000 + "x", "é中" * 3000, ""]


def test_ids_equal_the_library(pairs, library, texts):
    ids, counts = pairs.encode_all(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("part", [1, 7, 1500])
def test_streaming_gives_the_same_ids_in_bounded_memory(pairs, library, texts, part):
    for text in [*texts[-5:], "".join(texts[:40])]:
        encoder, out = StreamingEncoder(pairs), []
        for at in range(0, len(text), part):
            out.append(encoder.push(text[at:at + part]))
            assert len(encoder.rest) < 3000 + part
        ids = np.concatenate([*out, encoder.finish()]).astype(np.int64)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        decoder = StreamingDecoder(pairs)
        assert "".join(decoder.push(ids[k:k + 3]) for k in range(0, len(ids), 3)) + decoder.push(ids[:0], True) == text


def test_odd_rows_round_trip(odd_documents, tokenizer_file):
    encoded = byte_pairs.encode_texts(odd_documents, tokenizer_file)
    rows = byte_pairs.decode_tokens(encoded, tokenizer_file).collect()
    assert len(rows) == 9
    assert all(r.decoded == (r.text or "") for r in rows)


@pytest.mark.parametrize("count", [0, 1, 5, 300, 3000])
def test_elias_fano_selects_every_value(count):
    values = np.sort(np.random.default_rng(1).integers(-50, 1000 * count + 1, count))
    code = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert code.values().tolist() == values.tolist()
    assert [code.select(i) for i in range(count)] == values.tolist()


def test_token_files_hold_all_documents_in_order(spark, odd_documents, tokenizer_file, library):
    files = token_store.write_token_files(odd_documents, tokenizer_file, new_run_dir(spark, "token_test"))
    rows = token_store.read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7]
    at = 0
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for row in rows:
        ids = np.array([*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    first = files.orderBy("start").first()
    assert TokenFileReader(first.path).document(0)[-1] == 0


def test_no_documents(spark, odd_documents, tokenizer_file):
    files = token_store.write_token_files(odd_documents.limit(0), tokenizer_file, new_run_dir(spark, "token_test"))
    assert token_store.read_token_files(files).collect() == []


def merged_text(text, merges):
    """Tokens of a text by the definition: the first pair of the best merge, one at a time."""
    ranks, tokens = {(a, b): i for i, (a, b, _) in enumerate(merges)}, list(text)
    while found := [(ranks[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]:
        at = min(found)[1]
        tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
    return tokens


def test_lookahead_covers_chains_of_merges():
    """Made up: whether 'a' joins 'b' depends on the last of twelve letters."""
    letters = "abcdefghijkl"
    merges = [(a, b, a + b) for a, b in zip(letters, letters[1:])][::-1]
    assert byte_pairs.sufficient_lookahead(merges, {t: len(t) for t in [*letters, *(m for *_, m in merges)]}) == 11
    assert merged_text(letters, merges)[0] == "ab" and merged_text(letters[:-1], merges)[0] == "a"


def test_tokens_before_the_lookahead_are_final():
    draw = random.Random(4)
    for _ in range(1500):
        vocabulary, merges = list("abcd"[:draw.randint(1, 4)]), []
        for _ in range(10):
            a, b = draw.choice(vocabulary), draw.choice(vocabulary)
            if a + b not in vocabulary and len(a + b) < 7:
                merges.append((a, b, a + b))
                vocabulary.append(a + b)
        reach = byte_pairs.sufficient_lookahead(merges, {t: len(t) for t in vocabulary})
        text = "".join(draw.choice(vocabulary) for _ in range(20))
        whole = merged_text(text, merges)
        for cut in range(1, len(text), 5):
            end = 0
            for token, expected in zip(merged_text(text[:cut], merges), whole):
                end += len(token)
                if end > cut - reach:
                    break
                assert token == expected


def test_merge_list_that_uses_a_token_too_early():
    with pytest.raises(ValueError):
        byte_pairs.sufficient_lookahead([("ab", "c", "abc"), ("a", "b", "ab")], {"a": 1, "b": 1, "c": 1, "ab": 2, "abc": 3})
