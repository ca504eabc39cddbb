"""SentencePiece encoding against the library, term audit and word runs against brute force, on made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import sentencepiece

from adfunnel.llm import piece_rounds, term_audit, word_runs

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, source string, id string, ids string, term string, digest string"
RANDOM = random.Random(7)
SIGNS = [*"abeth10=-_.,'", " ", " ", "\n", "é", "字", "▁", "😀", "́", "\x00"]
TEXTS = [None, "", " ", "a", "a", " a  b ", "<s> </s> <0x0A>", "x" + " " * 77 + "the", "ab" * 900, "漢字" * 300, "It isn't.\n\tNo " * 400]
TEXTS += ["".join(RANDOM.choice(SIGNS) for _ in range(RANDOM.randint(1, 300))) for _ in range(60)]
TEXTS += [" ".join(RANDOM.choice("ab") for _ in range(RANDOM.randint(1, 90))) for _ in range(60)]
TEXTS += [" ".join(["one two three"] * 9 + ["end"]), "same " * 40000]


def rows():
    """Repeated texts and ids, nulls, and columns named like those the operators make."""
    made = [(i, t, [None, "en", "fr", ""][i % 4], ["web", None, "book"][i % 3], *["clash"] * 4) for i, t in enumerate(TEXTS)]
    return made + made[:20]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_pieces_match_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = Counter(map(tuple, piece_rounds.piece_digests(docs, MODEL).collect()))
    want = Counter()
    for i, text, *_ in rows():
        ids = model.encode(text or "")
        want[i, len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids))] += 1
    assert got == want
    assert piece_rounds.piece_digests(docs.limit(0), MODEL).count() == 0


def test_long_texts_come_in_parts(spark):
    text = "A long text, made up for the test. " * 40000
    parts = piece_rounds.piece_ids(spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id int, text string"), MODEL).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = defaultdict(list)
    for row in sorted(parts, key=lambda r: (r.id, r.part)):
        ids[row.id] += row.ids
    assert dict(ids) == {1: model.encode(text), 2: model.encode("short")}
    assert Counter(r.id for r in parts)[1] > 1


def test_bytes_without_a_character_decode_like_the_library():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rounds = piece_rounds.piece_rounds(MODEL)
    for ids in ([231, 187], [231, 300, 187, 400], [1, 259, 260, 2], [35, 300], [300, 300]):
        decode = rounds.decoder()
        assert "".join(decode([i]) for i in ids) + decode(None) == model.decode(ids)


def brute_divergence(docs, least, most):
    with_term, n = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        n[lang or "", source or ""].update(terms)
        with_term[lang or ""].update(set(terms))
    out = []
    for lang, found in with_term.items():
        kept = [t for t in found if found[t] >= least]
        groups = {s: c for (l, s), c in n.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


def test_divergence_of_sources(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    want = brute_divergence(rows(), 3, 5)
    assert {w[2] for w in want} == {"pair", "term"}
    # With digests of 2 bits nearly all terms share theirs with others.
    for bits in (64, 2):
        assert sorted(map(tuple, term_audit.source_divergence(docs, top_terms=5, digest_bits=bits).collect())) == want
    assert term_audit.source_divergence(docs.limit(0)).count() == 0


def brute_runs(x, least):
    found = {}
    for q in range(1, len(x) // 2 + 1):
        i = 0
        while i < len(x) - q:
            j = i
            while j < len(x) - q and x[j] == x[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_word_runs(spark):
    some = [r for r in rows() if len(r[1] or "") < 5000]
    got = Counter(map(tuple, word_runs.word_runs(spark.createDataFrame(some, SCHEMA)).collect()))
    want, runs_seen = Counter(), 0
    for i, text, *_ in some:
        words = (text or "").encode().split()
        runs = brute_runs(words, 12)
        runs_seen += len(runs)
        again = {k for s, n, q in runs for k in range(s + q, s + n)}
        longest = min(((-n, s, q) for s, n, q in runs), default=None)
        first = (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2]) if runs else (None,) * 4
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want[i, len(runs), *first, sha(listed), sha(b" ".join(w for k, w in enumerate(words) if k not in again))] += 1
    assert runs_seen > 50
    assert got == want
    assert word_runs.word_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_of_a_long_text(spark):
    row = word_runs.word_runs(spark.createDataFrame([(1, TEXTS[-1] * 4)], "doc_id int, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.collapsed_sha256) == (1, 0, 160000, 1, sha("same"))
