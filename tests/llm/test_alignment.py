"""Token alignment against a plain version that encodes whole texts."""

import hashlib
import json
import os
import random
from collections import Counter

from emporia.llm import queries
from emporia.llm.vocabulary import byte_letters
from tests.llm.tables import folder_with


def brute(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = {letter: value for value, letter in byte_letters().items()}
    with open(os.path.join(folder, "byte_bpe_50k.json")) as file:
        names = {i: name for name, i in json.load(file)["model"]["vocab"].items()}
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out, all_links = {}, {}
    for k, text in texts.items():
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts_a, parts_b = [bytes(values[c] for c in names[i]) for i in ids_a], [bytes_b(i) for i in ids_b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            out[k], all_links[k] = [0, 0, 0, 0, ""], []
            continue
        ends = lambda parts: [sum(map(len, parts[: n + 1])) for n in range(len(parts))]
        ends_a, ends_b = ends(parts_a), ends(parts_b)
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, low = [], 0
        for cut in cuts:
            inside = lambda ids, e: ",".join(str(i) for i, end in zip(ids, e) if low < end <= cut)
            groups.append(inside(ids_a, ends_a) + "|" + inside(ids_b, ends_b))
            low = cut
        all_links[k] = [
            (i, j) for i, end_a, part_a in zip(ids_a, ends_a, parts_a) for j, end_b, part_b in zip(ids_b, ends_b, parts_b)
            if end_a - len(part_a) < end_b and end_b - len(part_b) < end_a
        ]
        out[k] = [len(ids_a), len(ids_b), len(groups), len(all_links[k]), hashlib.sha256(";".join(groups).encode()).hexdigest()]
    counts = Counter(link for links in all_links.values() for link in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    return {k: [*out[k], sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)] for k, links in all_links.items()}


def test_job_equals_whole_texts_aligned_plainly(spark):
    random.seed(6)
    bits = ["hello", "World's", "  ", " ", "\n", "\t", "naïve", "日本語", "▁", "<|endoftext|>", "<s>", "</s>", "12345", "don't", "...", " ", "🙂", "antidisestablishment", "á", "\r\n", "fi"]
    texts = {k: "".join(random.choice(bits) + random.choice(["", " "]) for _ in range(random.randint(1, 30))) for k in range(250)}
    # Odd rows: null, empty, blank, control characters, a long word and a longer text.
    texts |= {900: None, 901: "", 902: " ", 903: "  ", 904: "a\0b", 905: "x" * 3000, 906: "the end of the word " * 60, 907: "\n", 908: " lead", 909: "trail  "}
    folder = folder_with(spark, documents=([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, pairs string"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    got = {r.doc_id: [r[c] for c in columns] for r in queries.aligned_tokens(spark, folder).collect()}
    assert got == brute(texts)
    assert sum(row[0] > 0 for row in got.values()) > 100


def test_empty_table_and_repeated_rows(spark):
    folder = folder_with(spark, documents=([], "doc_id long, text string"))
    assert queries.aligned_tokens(spark, folder).count() == 0
    folder = folder_with(spark, documents=([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string"))
    rows = sorted((r.n_links, r.count_sum) for r in queries.aligned_tokens(spark, folder).collect())
    assert rows == [(0, 0), (2, 4), (2, 4)]
