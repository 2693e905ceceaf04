import os
import random

import numpy as np
import pytest
import tiktoken

from tidemark.llm.bpe import PATTERN, Transducer, decode_stream, decode_texts, encode_and_decode, encode_texts, read_ranks


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def ranks(request):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    r = random.Random(4)
    kinds = ["abcdefghijklmnopqrstuvwxyz", "ab", "the ing ou er", "0123456789", " \n\t\r", "éèüßñ漢字仮名한국어", "!?.,;:'\"-_/\\", "🙂👩‍👩‍👧\u0301\u200d\x00"]
    out = ["", "a", "<|endoftext|>", " " * 500, "a" * 700, "=" * 333, "\u00a0 \u2003x", "don't WE'LL 'S"]
    return out + ["".join(r.choice(r.choice(kinds) if r.random() < 0.2 else kinds[i % 8]) for _ in range(r.randrange(1, 200))) for i in range(800)]


def test_encoding_equals_the_reference(ranks):
    import regex
    own, machine = reference(ranks), Transducer(ranks)
    for text in texts():
        assert [i for p in regex.findall(PATTERN, text) for i in machine.encode(p.encode())] == own.encode_ordinary(text)


def test_tables_encode_and_decode(spark, ranks):
    own, all_texts = reference(ranks), [None, *texts(), "x" * 300_000, "Word é漢 " * 50_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(all_texts)], "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in decode_texts(encode_texts(docs, ranks), ranks).collect()}
    assert {r.doc_id: r for r in encode_and_decode(docs, ranks).collect()} == got
    for i, text in enumerate(all_texts):
        assert got[i].text == (text or "") and got[i].n_tokens == len(got[i].ids) // 4
        if i != len(all_texts) - 2:  # one very long word takes the reference too long
            assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == own.encode_ordinary(text or "")


def test_decoding_token_by_token(ranks):
    text = "né 漢字 🙂!"
    ids = np.array([i for i in reference(ranks).encode_ordinary(text)])
    parts = list(decode_stream(iter(ids.reshape(-1, 1)), {i: t for t, i in ranks.items()}))
    assert "".join(parts) == text and "\ufffd" not in "".join(parts)


def test_neighbours_stay_apart_as_merging_leaves_them(ranks):
    machine, r = Transducer(ranks), random.Random(5)
    whole = [i for i, t in ranks_by_length(ranks) if machine.merged(t) == [i]]
    for a, b in ((r.choice(whole), r.choice(whole)) for _ in range(20_000)):
        assert machine.apart(a, b) == (machine.merged(machine.bytes[a] + machine.bytes[b]) == [a, b])


def ranks_by_length(ranks):
    """Short tokens join most often; some long ones are among them."""
    return [(i, t) for t, i in ranks.items() if len(t) < 4 or i % 50 == 0]
