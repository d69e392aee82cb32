"""Token alignment against whole-text encoding and a comparison of all token pairs."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from reelstats.llm import token_alignment
from reelstats.llm.token_alignment import Aligner, TokenizerFiles, shared_cuts

# Made up: white space of all kinds, pieces that look like special tokens, letters of several scripts.
SNIPPETS = [*" \n\t\r\x1c\x85\xa0　᠎​\x00ab.,'s();}é日▁ﬁ0１", "  ", "\n\n", "\r\n", "<s>", "<|endoftext|>",
            "<0x0A>", "word", "don't", " the", ");\r", "😀", "é", " Anna", " understanding"]


@pytest.fixture(scope="module")
def files():
    return TokenizerFiles.read()


class Plain:
    """Encodes whole texts and compares every A token with every B token."""

    def __init__(self, files):
        self.a = tokenizers.Tokenizer.from_str(files.byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        spelling = token_alignment.Encoders(files)
        self.spell = spelling.spell_a, spelling.spell_b

    def tokens(self, text):
        """(id, start, end) of the tokens of A and of B, or none."""
        if not text:
            return [], []
        sides = []
        for ids, spell in zip((self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)), self.spell):
            parts, at = [spell(np.array([i], np.int32).tobytes()) for i in ids], 0
            if b"".join(parts) != f" {text}".encode():
                return [], []
            sides.append([])
            for i, part in zip(ids, parts):
                sides[-1].append((i, at, at + len(part)))
                at += len(part)
        return sides

    def rows(self, texts):
        aligned = []
        for text in texts:
            a, b = self.tokens(text)
            cuts = sorted({end for *_, end in a} & {end for *_, end in b})
            groups = []
            for start, end in zip([0, *cuts], cuts):
                inside = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)]
                groups.append("|".join(inside))
            links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
            aligned.append((a, b, groups, links))
        total = Counter(link for *_, links in aligned for link in links)
        most = {}
        for (_, j), n in total.items():
            most[j] = max(most.get(j, 0), n)
        return [(len(a), len(b), len(groups), len(links), sum(total[x] == most[x[1]] for x in links), sum(total[x] for x in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in aligned]


def made_up_texts(n, seed=4):
    rng = random.Random(seed)
    return ["".join(rng.choices(SNIPPETS, k=rng.randint(0, 25))) for _ in range(n)]


def test_chunks_encode_like_whole_texts(files):
    plain, encoders = Plain(files), token_alignment.Encoders(files)
    texts = made_up_texts(3000)
    for text, found in zip(texts, encoders(texts)):
        expected = [[i for i, *_ in side] for side in plain.tokens(text)]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in found or (b"", b"")] == expected, repr(text)


def test_cuts_are_the_common_ends():
    rng = random.Random(6)
    for share in (0.02, 0.5, 0.98):
        a, b, sizes, start = [], [], [], 0
        for _ in range(30):
            length = rng.randint(1, 400)
            ends = [sorted({length, *(i for i in range(1, length) if rng.random() < share)}) for _ in range(2)]
            sizes.append(len(ends[0]))
            a += [start + e for e in ends[0]]
            b += [start + e for e in ends[1]]
            start += length
        expected = [i for i, end in enumerate(a) if end in set(b)]
        assert shared_cuts(np.array(a), np.array(b), np.array(sizes)).tolist() == expected


def test_digests_match_plain_comparison(spark, make_docs, files):
    texts = [None, "", " ", "a", "▁", "the cat sat on the mat\n" * 3, "x" * 5000, "日本語のテキスト" * 40, *made_up_texts(60)]
    ids = [*range(len(texts))]
    docs = make_docs([*texts, texts[5], "no id"], [*ids, 5, None]).selectExpr("*", "1 as pairs", "2 as row")
    found = token_alignment.alignment_digests(docs, files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = Plain(files).rows([*texts, texts[5], "no id"])
    assert Counter(map(tuple, found.collect())) == Counter((i, *row) for i, row in zip([*ids, 5, None], expected))


def test_rare_and_frequent_pairs_count_alike(spark, make_docs, files):
    aligned = token_alignment.align(make_docs(made_up_texts(40)), files).cache()
    sums = [sorted(token_alignment.with_link_strength(aligned, 32_000, share).select("doc_id", "n_best", "count_sum").collect())
            for share in (0, 0.01, 1)]
    assert sums[0] == sums[1] == sums[2]


def test_empty_table_and_long_text(spark, make_docs, files):
    assert token_alignment.alignment_digests(make_docs([]), files).count() == 0
    text = "one two  three\n" * 60_000
    n_a, n_b, n_groups, n_links, groups, pairs, counts = (x[0].as_py() for x in Aligner(files)([text]))
    assert n_groups == groups.count(";") + 1 and n_a == groups.count(",") + n_groups - (n_b - n_groups)
    assert sum(counts) == n_links and len(pairs) < 20
