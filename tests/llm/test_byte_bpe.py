"""Token ids against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe

TEXTS = ["", None, "Hello, world!", "  two  spaces \n\n and\ttabs  ", "naïve café — ½ 東京 🙂🙃", "<|endoftext|>",
         "it's we'll 12345 3.14", "a" * 5000, " " * 3000, "no break wide", "\u0000\u0001", "x" * 63 + "y"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_ranks_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_matches_library_on_joined_entries(ranks, library):
    rng, transducer, entries = random.Random(2), byte_bpe.Transducer(ranks), list(ranks)
    for n in range(4000):
        piece = b"".join(rng.choices(entries, k=rng.randint(1, 6) if n % 100 else 900))
        assert transducer.encode(piece) == library._core_bpe.encode_single_piece(piece)


def test_documents_round_trip(make_docs, ranks, library):
    docs = make_docs(TEXTS + TEXTS[:3]).withColumn("token_ids", F.lit("own column"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 3
    digests = {r.doc_id: r for r in byte_bpe.token_digests(docs, ranks).collect()}
    for row in rows:
        text = (TEXTS + TEXTS[:3])[row.doc_id] or ""
        expected = library.encode_ordinary(text)
        assert (row.token_ids, row.text) == (expected, text)
        digest = digests[row.doc_id]
        assert digest.n_tokens == len(expected)
        assert digest.ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_decoder_waits_for_cut_characters(ranks, library):
    ids = np.array(library.encode_ordinary("🙂 é 東京" * 3))
    entries = [e for e, _ in sorted(ranks.items(), key=lambda x: x[1])]
    assert "".join(byte_bpe.decoded_text((ids[i:i + 1] for i in range(len(ids))), entries)) == "🙂 é 東京" * 3
    assert os.path.exists(byte_bpe.default_ranks_path())
