"""Token links compared with a plain walk over the tokenizers' own results."""

import os
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from scorewright.llm.alignment import align_tokens
from scorewright.llm.queries import tokenizer_pair


def _aligned(texts):
    """Groups of (A ids, B ids) for each text, from both libraries and byte offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in plain} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in plain)}

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        if not text:
            yield []
            continue
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, piece(i)) for i in b.encode(text)]
        if not b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
            yield []
            continue
        groups, own, other, gap = [], [], [], 0
        right = iter(right)
        for i, token in left:
            own.append(i)
            gap += len(token)
            while gap > 0:
                j, token = next(right)
                other.append(j)
                gap -= len(token)
            if gap == 0:
                groups.append((own, other))
                own, other = [], []
        yield groups


def test_links_match_a_plain_walk(make_docs, documents):
    texts = [None, "", " ", "x", "  two  spaces\n\n\tand tabs ", "<|endoftext|> <s> </s>", "has ▁ inside", "né 漢字 🙂 \x00 !"]
    texts += ["ab" * 700 + " " * 50 + "aaab" * 90] + [r["text"] for r in documents.limit(150).collect()]
    texts += texts[20:30]
    expected = list(_aligned(texts))
    counts, highest = Counter(), defaultdict(int)
    for groups in expected:
        counts.update({(a, b) for own, other in groups for a in own for b in other})
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    found = {r["doc_id"]: r for r in align_tokens(make_docs(list(enumerate(texts))), tokenizer_pair()).collect()}
    assert len(found) == len(texts)
    for n, groups in enumerate(expected):
        links = [(a, b) for own, other in groups for a in own for b in other]
        names = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        numbers = (
            sum(len(own) for own, _ in groups),
            sum(len(other) for _, other in groups),
            len(groups),
            len(links),
            sum(counts[link] == highest[link[0]] for link in links),
            sum(counts[link] for link in links),
            names,
        )
        assert tuple(found[n])[1:] == numbers, texts[n]


def test_no_documents(make_docs):
    assert align_tokens(make_docs([]), tokenizer_pair()).count() == 0
    assert [tuple(r)[1:] for r in align_tokens(make_docs([(1, None)]), tokenizer_pair()).collect()] == [(0,) * 6 + ("",)]
