"""Token alignment against a plain version that compares byte ranges pair by pair."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def _byte_level(token):
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in token)


def plain_alignment(texts):
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def spans(ids, token):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(token(i))))
            at += len(token(i))
        return out, b"".join(map(token, ids))

    docs, counts = {}, Counter()
    for key, text in texts:
        wanted = (" " + (text or "")).encode()
        in_a, bytes_a = spans(a.encode(wanted.decode(), add_special_tokens=False).ids, lambda i: _byte_level(a.id_to_token(i)))
        in_b, bytes_b = spans(b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        if not text or bytes_a != wanted or bytes_b != wanted:
            docs[key] = None
            continue
        links = [(x[0], y[0]) for x in in_a for y in in_b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in in_a} & {y[2] for y in in_b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, _, end in side if start < end <= cut) for side in (in_a, in_b)))
            start = cut
        docs[key] = len(in_a), len(in_b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
        counts.update(links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return {
        k: (0, 0, 0, 0, "", 0, 0) if d is None else
        (*d[:3], len(d[3]), d[4], sum(counts[p] == best[p[1]] for p in d[3]), sum(counts[p] for p in d[3]))
        for k, d in docs.items()
    }


def _texts():
    rng = random.Random(8)
    parts = ["the ", "cat", " sat", "é", "ß", "  ", "\n", "\t", "1", "2345", "'s", "汉字", "🙂", "​", "\x00", "<|endoftext|>", "<s>",
             "</s>", "<0x41>", "ing ", "un", "believ", "able", "　", "é", "###"]
    texts = [None, "", " ", "a", "▁", "a▁b", "x" * 3000, " " * 500, "<unk>", "word " * 2000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(150)]
    return list(enumerate(texts + texts[20:30]))


def test_alignment_equals_comparing_all_tokens(spark, tmp_path, monkeypatch):
    want = plain_alignment(_texts())
    assert sum(v[0] == 0 for v in want.values()) >= 4
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in _texts()], "doc_id long, text string, `row` int, pairs string")
    table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for share in (token_alignment.FREQUENT_SHARE, 0.01, 2.0):  # all, some and next to no pairs are looked up
        monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
        monkeypatch.setattr(token_alignment, "RUN_BYTES", 2000)
        rows = token_alignment.aligned_documents(spark, str(tmp_path)).collect()
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows}
        assert len(rows) == len(want) and got == want


def test_tables_without_texts(spark, tmp_path):
    for name, rows in (("none", []), ("null", [(1, None), (None, "")])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / name / "documents.parquet"))
        got = token_alignment.aligned_documents(spark, str(tmp_path / name)).collect()
        assert len(got) == len(rows) and all(r.n_links == r.count_sum == 0 and r.groups_sha256 == "" for r in got)
