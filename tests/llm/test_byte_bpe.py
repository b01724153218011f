"""Very long pieces against the reference encoder, on made-up texts."""

import os
import random

import pytest
import tiktoken

from starmart.llm import byte_bpe


@pytest.fixture(scope="module")
def encoders():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return byte_bpe.ByteBPE(ranks), tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("make", [
    lambda rng: "".join(rng.choices("etaoinshrdlu", k=1_000_000)), lambda rng: "a" * 100_000, lambda rng: "".join(rng.choices("añ日", k=5_000)),
    lambda rng: "=-" * 3_000 + " " * 500 + "x" * 65 + "12" * 400, lambda rng: " ".join("".join(rng.choices("abc", k=n)) for n in range(60, 70))])
def test_long_pieces_encode_alike(encoders, make):
    own, reference = encoders
    text = make(random.Random(4))
    ids, data = next(own.encode_texts([text]))
    assert ids == ",".join(map(str, reference.encode(text, disallowed_special=()))) and data == text.encode()


def test_a_worker_keeps_a_bounded_number_of_pieces(encoders):
    own, _ = encoders
    for start in range(0, 400_000, 20_000):  # made-up words, each only once
        texts = [" ".join(f"{n:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for n in range(start, start + 20_000))]
        assert next(own.encode_texts(texts))[1] == texts[0].encode()
    assert len(own.known) < 200_000


def test_new_words_of_a_text_are_encoded_together(encoders, monkeypatch):
    own, reference = encoders
    queries, encode = [], own._encode
    monkeypatch.setattr(own, "_encode", lambda pieces: (queries.append(len(pieces)), encode(pieces)))
    rng = random.Random(7)  # made-up words of 1 to 12 letters, which need different numbers of merges
    text = " ".join("".join(rng.choices("etaoinshrdluñ日", k=rng.randint(1, 12))) for _ in range(18_000))
    ids, data = next(own.encode_texts([text]))
    assert ids == ",".join(map(str, reference.encode(text, disallowed_special=()))) and data == text.encode()
    assert len(queries) == 1 and queries[0] > 10_000
