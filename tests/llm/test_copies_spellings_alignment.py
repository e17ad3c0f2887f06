"""Near copies, spelling variants and token alignment against plain Python on small invented documents."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from berth.llm import hyperminhash, spelling, token_alignment, words

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: `n`, `row` and `key` clash with names that the operators use inside.
COLUMNS = "doc_id long, text string, n long, row long, key string"
ODD = [None, "", " ", "one", "Two words", "tail ", "  \t\n  x  ", "a<|endoftext|>b </s>", "nul\x00byte", "日本語 テキスト𠮷", "▁underlined", "x" * 5000, "é é  café. "]


def _table(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, "k") for i, t in enumerate(texts)], COLUMNS).repartition(3)


def _sentence(rng, n):
    return " ".join(rng.choice(["quay", "Crane", "été", "hold", "bilge", "it's", "winch,"]) + str(rng.randrange(60)) for _ in range(n))


def _shingles(text, size=5):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    base = _sentence(rng, 90).split(" ")
    # Copies with a word changed here and there; two copies may differ too much to link, but both link to the original.
    edited = [" ".join("changed" if k in rng.sample(range(90), rng.randrange(1, 3)) else w for k, w in enumerate(base)) for _ in range(40)]
    short = ["six short words and one more", "six short words and one more here", "six short words and one more here too"]
    texts = [*ODD, *edited, " ".join(base), " ".join(base).upper(), *short, *short, *(_sentence(rng, rng.randrange(3, 120)) for _ in range(30))]
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in hyperminhash.group_near_copies(_table(spark, texts)).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert hyperminhash.group_near_copies(_table(spark, texts).limit(0)).count() == 0


def test_sketches_estimate_the_similarity():
    rng = np.random.default_rng(1)
    members = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for common in (0, 1000, 2500):
        a, b = members[:3000], np.concatenate([members[:common], rng.integers(0, 1 << 63, 3000 - common, dtype=np.uint64)])
        registers = hyperminhash.sketch([a, b])
        estimate = hyperminhash.estimated_jaccard(registers[:1], registers[1:], np.array([3000]), np.array([3000]))[0]
        assert abs(estimate - common / (6000 - common)) < 0.15


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(4)
    # Made-up misspellings of invented words.
    forms = {"lantern": 60, "lanten": 12, "lantren": 7, "lanter": 2, "harbour": 50, "harbor": 10, "harbur": 5, "élévateur": 30, "élévateurs": 6, "élevateur": 6, "aaaaaa": 25, "aaaaaaa": 5, "planter": 12, "Lantern": 3}
    runs = [w for w, n in forms.items() for _ in range(n)]
    rng.shuffle(runs)
    texts = [*ODD, *("-".join(runs[i : i + 9]) for i in range(0, len(runs), 9))]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = {}
    for word, n in counts.items():
        others = sorted((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w))
        form = others[0] if others and counts[others[0]] >= 5 * n else None
        expected[word] = (form, n, len(others), counts.get(form))
    rows = spelling.group_spellings(_table(spark, texts)).collect()
    found = {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows}
    assert found == expected and found["harbur"][0] == "harbour"
    for row in rows:
        root = row.word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root
    assert spelling.group_spellings(_table(spark, texts).limit(0)).count() == 0


def _aligned(texts):
    """What both tokenizers give for whole texts, aligned token by token over their decoded bytes."""
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    # The tokenizers library shows how it writes each byte that UTF-8 uses.
    split = ByteLevel(add_prefix_space=False, use_regex=False)
    sample = [*map(chr, range(0x800)), *map(chr, range(0x800, 0xD800, 64)), "\ue000", *map(chr, range(0x10000, 0x110000, 4096))]
    alphabet = {c: byte for char in sample for c, byte in zip(split.pre_tokenize_str(char)[0][0], char.encode())}
    rows, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spell_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        spell_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            rows.append(None)
            continue
        of_a, of_b = ([k for k, token in enumerate(tokens) for _ in token] for tokens in (spell_a, spell_b))
        places = sorted(set(zip(of_a, of_b)))
        groups, own = [], ([], [])
        for i in range(len(of_a)):
            if i == 0 or of_a[i] != of_a[i - 1]:
                own[0].append(str(ids_a[of_a[i]]))
            if i == 0 or of_b[i] != of_b[i - 1]:
                own[1].append(str(ids_b[of_b[i]]))
            if i + 1 == len(of_a) or (of_a[i] != of_a[i + 1] and of_b[i] != of_b[i + 1]):
                groups.append("|".join(map(",".join, own)))
                own = ([], [])
        links = [(ids_a[i], ids_b[j]) for i, j in places]
        counts.update(set(links))
        rows.append((len(ids_a), len(ids_b), groups, links))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if row is None else
        (row[0], row[1], len(row[2]), len(row[3]), sum(counts[x] == highest[x[0]] for x in row[3]), sum(counts[x] for x in row[3]), hashlib.sha256(";".join(row[2]).encode()).hexdigest())
        for row in rows
    ]


@pytest.mark.parametrize("frequent", [20, 100_000])
def test_alignment_equals_whole_texts(spark, frequent):
    rng = random.Random(6)
    texts = [*ODD, *(_sentence(rng, rng.randrange(1, 60)) for _ in range(25))]
    docs = _table(spark, texts)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, BYTES, PIECES, frequent).collect()}
    assert found == dict(enumerate(_aligned(texts)))
    assert token_alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_words_of_a_long_text_equal_those_of_its_parts():
    import pyarrow as pa

    parts = ["ab " * 30_000, "c" * 70_000 + " d", "é" * 40_000]
    (_, _, whole), = words.text_blocks(pa.array([" ".join(parts)]))
    single = [words.split_words(block, words.SPACED).hashes for part in parts for _, _, block in words.text_blocks(pa.array([part]))]
    assert np.array_equal(words.split_words(whole, words.SPACED).hashes, np.concatenate(single))
