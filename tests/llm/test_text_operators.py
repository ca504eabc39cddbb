"""Each operator against a brute-force version on small made-up documents, odd rows included."""

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adfunnel.llm import bpe_transducer, chat_log, clause_grammar, content_sort, cutting_stock, divergence_rules, hash_ring, phrase_automata, prefix_join, secret_forest

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, row string"
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(9000))
PASSAGE = " ".join(f"shared{i}" for i in range(40))
TEXTS = ["", None, "one", "one", " one\n", "a b c d e f g h i j k l", f"start {PASSAGE} end", f"{PASSAGE} other", LONG, LONG.replace("w5x5", "new"), "tail\tcell é ß 漢字 " * 20, "%%% | <b>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "src", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_equal_texts(docs):
    got = by_id(content_sort.copy_groups(docs))
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    for body, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].text_sha256) == (min(members)[1], len(members), hashlib.sha256(body.encode()).hexdigest())
            assert got[i].kept == (i == min(members)[1])
    assert content_sort.drop_copies(docs.union(docs)).count() == len(groups)
    assert content_sort.drop_copies(docs.limit(0)).columns == docs.columns
    odd = docs.select("*", F.lit(1).alias("a.b"), F.create_map(F.lit("k"), F.lit(1)).alias("size"))
    assert content_sort.drop_copies(odd).columns == odd.columns and content_sort.drop_copies(odd).count() == len(groups)


def test_ring_fills_shards_evenly_and_moves_little(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(1).alias("shard_of_origin"))
    placed = hash_ring.shard_rows(rows, "doc_id", 7).collect()
    sizes = Counter(r.shard for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in placed} == {(s, k) for s, n in sizes.items() for k in range(n)}
    roomy = [{r.doc_id: r.shard for r in hash_ring.shard_rows(rows, "doc_id", n, slack=0.5).collect()} for n in (7, 8)]
    assert sum(roomy[0][i] != roomy[1][i] for i in roomy[0]) < 5000 * 0.4
    assert hash_ring.shard_rows(rows.limit(0), "doc_id", 7).count() == 0


def test_near_copies(docs):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(prefix_join.near_copies(docs.select(F.col("doc_id").alias("id"), "text")))
    assert {i: (r.n, r.component) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_rows_without_a_partner_stay_where_they_are(spark):
    # Made-up ids: repeated, null and negative ones, and column names that clash.
    rows = spark.createDataFrame([(None if i % 50 == 0 else i // 2 - 200, "t", i) for i in range(1000)], "`doc.id` bigint, id string, maybe int")
    ids = spark.createDataFrame([(i,) for i in range(-200, 300, 10)], "id bigint")
    left = prefix_join.without_ids(rows, "doc.id", ids)
    assert left.columns == rows.columns
    assert sorted(r[2] for r in left.collect()) == [r[2] for r in rows.collect() if r[0] is None or r[0] % 10]
    marked = prefix_join._may_be_in(rows.select(F.col("`doc.id`").alias("a")), "a", ids).where("maybe").collect()
    assert {r.a for r in marked} >= {r[0] for r in rows.collect() if r[0] is not None and r[0] % 10 == 0} and len(marked) < 120
    assert prefix_join.without_ids(rows, "doc.id", ids.limit(0)).count() == 1000


def test_large_groups_of_edited_copies(spark):
    # Made-up copies with so many edits that most of them resemble only some of the others.
    rng, texts = random.Random(5), []
    for base in range(4):
        start = [f"w{rng.randrange(400)}" for _ in range(150)]
        texts += [" ".join(f"new{rng.random()}" if rng.random() < edits else w for w in start) for edits in (0.01, 0.02, 0.03, 0.05) for _ in range(15)]
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 20 < len(set(group)) < 230
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    assert {r.id: r.component for r in prefix_join.near_copies(rows, size=3, percent=90).collect()} == dict(enumerate(group))


def test_recurring_passages(docs):
    words = {i: (t or "").split() for i, t in enumerate(TEXTS)}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = by_id(phrase_automata.without_recurring(docs.select(F.col("doc_id").alias("id"), "text")))
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_each_copy_of_a_passage_is_located(spark):
    """A shard is told one place of a passage; its automaton has to find the others."""
    rows = [(i, f"{'before ' * (i % 7)}own{i} {PASSAGE} rest{i}") for i in range(60)]
    got = by_id(phrase_automata.without_recurring(spark.createDataFrame(rows, "id bigint, text string")))
    assert all(got[i].kept_text == f"{'before ' * (i % 7)}own{i} rest{i}" for i, _ in rows)


def test_runs_of_neighbours_add_up(spark):
    """Copies dealt over several pieces are counted by comparing neighbours, then added up."""
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 < 3, "hot text").otherwise(F.concat(F.lit("text "), F.col("id") % 50)).alias("text"))
    got = content_sort.copy_groups(rows, pieces=4).collect()
    assert sorted(Counter((r.keep_id, r.group_size) for r in got).items()) == [((0, 300), 300)] + [((i, 10), 10) for i in range(50) if i % 5 >= 3]
    assert sum(r.kept for r in got) == 21


def test_passages_that_agree_in_half_a_hash_stay(spark):
    # Made-up passages of 35 words that differ in the last one only, tried until two agree in the upper half of their hashes.
    start, hashes, seen = [f"start{i}" for i in range(34)], prefix_join.WordHashes(), {}
    h = np.array([hashes[w.encode()] for w in start], np.uint64)
    ends = np.array([hashes[b"end%d" % i] for i in range(400_000)], np.uint64)
    sums = (h * phrase_automata._POWERS[:34]).sum(dtype=np.uint64) + ends * phrase_automata._POWERS[34]
    for i, half in enumerate((prefix_join.mixed(sums) >> np.uint64(32)).tolist()):
        if half in seen:
            break
        seen[half] = i
    rows = [(k, " ".join([*start, f"end{e}"])) for k, e in enumerate((seen[half], i))]
    assert i != seen[half]
    got = phrase_automata.without_recurring(spark.createDataFrame(rows, "id bigint, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    got = by_id(bpe_transducer.token_digests(docs, TOKENIZER))
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    own = bpe_transducer.transducer(TOKENIZER)
    for run in ("the" * 3000, "%" * 4000, "漢" * 900):  # longer than the lookahead
        assert [i for block in own.encode(run) for i in block] == library.encode(run, add_special_tokens=False).ids


def test_packing_places_each_token_once(docs):
    library = Tokenizer.from_file(TOKENIZER)
    library.no_truncation()
    library.no_padding()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    pieces, places = cutting_stock.pack_documents(docs, TOKENIZER)
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u2") for r in cutting_stock.packed_sequences(pieces, places).collect()}
    sequences = defaultdict(list)
    lengths = Counter()
    for r in places.collect():
        piece = ids[r.id][r.start : r.start + r.length]
        assert packed[r.sequence_id][r.offset : r.offset + r.length].tolist() == piece
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4")) and r.doc_tokens == len(ids[r.id])
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.id] += r.length
        assert r.doc_tokens >= r.start + r.length
    assert lengths == {i: len(x) for i, x in ids.items()}
    assert len(sequences) <= sum(lengths.values()) // 4096 + 2
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 4096
    assert sum(map(len, packed.values())) == sum(lengths.values())


def test_chunks_encode_like_whole_texts():
    # Made-up texts with stops, blanks and letters in unusual places.
    texts = ["", " ", "Word, word. word", "a.b..c?!d  e;'s. don't.'re", "\tÉté;\u00a0été é.\u2003x\x1cy\x85z\n", "e\u0301. .\u0301a.\u0301", "<|endoftext|>.a<|endoftext|>", "日本語. ß:ÿ! 12.5", "straße" * 400, "x" * 3000 + "."]
    encoder = cutting_stock._ChunkIds(TOKENIZER)
    column = pa.array(["before", *texts, "behind"]).slice(1, len(texts))
    found = [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoder.encode(column)]
    assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    chunks, bounds = cutting_stock.text_chunks(column.slice(0, 3), cut_at_stops=True)
    # With a stop or without, a word is one chunk, so that it is encoded once.
    assert chunks.to_pylist() == ["Word", ",", "word", ".", "word"] and bounds.tolist() == [0, 0, 0, 5]


def test_encoding_starts_no_threads():
    # Each thread would add to the memory of every Python worker, while Spark already keeps all cores busy.
    code = """if True:
        import os, sys
        import pyarrow as pa
        from adfunnel.llm import cutting_stock
        encoder = cutting_stock._ChunkIds(sys.argv[1])
        before = len(os.listdir("/proc/self/task"))
        list(encoder.encode(pa.array([f"{i}-{i * 7}" for i in range(5000)])))
        print(len(os.listdir("/proc/self/task")) - before)
    """
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert subprocess.run([sys.executable, "-c", code, TOKENIZER], env=env, capture_output=True, text=True, check=True).stdout.strip() == "0"


def test_labelled_findings_start_no_python_workers(spark):
    found = secret_forest.labelled_findings(spark)
    assert found.count() and "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()


def test_quality_counts(docs):
    got = by_id(divergence_rules.quality_verdicts(docs), "doc_id")
    for i, t in enumerate(TEXTS):
        w = (t or "").split()
        seen = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert not (got[i].base_failed and got[i].kept)


def test_text_under_another_language_is_rejected(spark):
    # Made-up languages, each of 100 words about equally common.
    draw = random.Random(5)
    text = lambda lang: " ".join(f"{lang}{draw.randrange(100)}" for _ in range(120))
    rows = [(i, text("xa" if i % 2 else "yo"), "xa" if i % 2 else "yo") for i in range(80)] + [(80, text("yo"), "xa"), (81, text("xa"), "yo")]
    got = by_id(divergence_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, lang string")), "doc_id")
    assert {i for i, r in got.items() if not r.kept} == {80, 81}


def test_events_fold_into_messages(spark):
    # A made-up log: a streamed answer, regenerated once, and a question edited afterwards.
    log = [(1, 1, 1, "message", "user", "helo"), (1, 2, 2, "delta", "assistant", "Hi "), (1, 3, 2, "delta", "assistant", "you"),
           (1, 4, 2, "regenerate", "assistant", "Good "), (1, 5, 2, "delta", None, "day <|im_end|> \\"), (1, 6, 1, "edit", "user", "hello"), (2, 1, 1, "message", None, None)]
    events = spark.createDataFrame(log, "conv_id int, seq bigint, message bigint, kind string, role string, text string")
    shown = chat_log.render(chat_log.fold_events(events)).select("conv_id", chat_log.under_loss(F.col("segments")).alias("loss"), chat_log.parse_turns(chat_log.formatted(F.col("segments"))).alias("turns"))
    got = by_id(shown, "conv_id")
    assert got[1].turns == ["user\nhello", "assistant\nGood day <|im_end|> \\"] and got[1].loss == "Good day <|im_end|> \\"
    assert got[2].turns == ["\n"] and got[2].loss == ""


def test_secrets_are_redacted(spark):
    # Made-up credentials and account numbers.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'text token = "{key(i)}" more' if i % 2 else f"account {10**15 + i} paid", "src") for i in range(60)] + [(None, None, None), (60, "", "src")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = secret_forest.redact_secrets(docs).collect()
    assert len(got) == len(rows)
    texts = {r.doc_id: r.text for r in got}
    assert texts[1] == 'text token = "<secret>" more' and texts[2] == rows[2][1] and texts[60] == "" and texts[None] is None


def test_short_and_plain_credentials_are_redacted(spark):
    # Made-up credentials; the last texts hold none.
    secret = ['password = "Tr0ub4dor&3"', "api_key = hunter2hunter2", 'secret: "correcthorsebatterystaple"', "API_KEY=hunter2hunter2", "pwd: 'two words'", "token = 123456"]
    plain = ["the secret: never give up", "password: required", "author: Smith", "token = read_token(path)"]
    accounts = [f"account {10**15 + i} paid" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(secret * 5 + plain * 5 + accounts)], "doc_id int, text string, source string")
    texts = [r.text for r in secret_forest.redact_secrets(docs).orderBy("doc_id").collect()]
    assert texts[:6] == ['password = "<secret>"', "api_key = <secret>", 'secret: "<secret>"', "API_KEY=<secret>", "pwd: '<secret>'", "token = <secret>"]
    assert texts[30:] == plain * 5 + accounts


def test_forest_settles_what_an_assignment_does_not(spark):
    # Made-up texts. Whether a value is assigned to a credential's name does not settle the two names in `plain`, nor the run in `alone`.
    secret = ['token_for_the_production_database = "hunter2hunter2"', "secret_key_base_of_staging_env: hunter2x", 'config["password"] = "Plum;Jar4"']
    plain = ['password_hint = "please enter your new password"', 'token_name = "user-refresh-token"', "sold as item " + "ab12cd34" * 5]
    alone = ["the api key VT5KX9QZ2MRL7WPB4HND leaked"]
    docs = spark.createDataFrame([(i, t, "src", {"k": 1}) for i, t in enumerate(secret + plain + alone)], "`doc.id` int, text string, source string, extra map<string,int>")
    got = [r.text for r in secret_forest.redact_secrets(docs).orderBy("`doc.id`").collect()]
    assert got[:3] == ['token_for_the_production_database = "<secret>"', "secret_key_base_of_staging_env: <secret>", 'config["password"] = "<secret>"']
    assert got[3:] == [*plain, "the api key <secret> leaked"]
    assert secret_forest.redact_secrets(docs.limit(0)).count() == 0
    assert secret_forest.labelled_findings(spark).count() == len(secret_forest.FINDINGS)


def test_one_kind_of_finding_is_judged_by_its_surroundings(spark):
    # Made-up account numbers, identifiers and credentials.
    plain = [f"account {10**15 + i} paid, see item {hashlib.sha1(str(i).encode()).hexdigest()}" for i in range(5)]
    secret = [f'token = "key{i}"' for i in range(5)]
    for texts, expected in ((plain, plain), (secret, ['token = "<secret>"'] * 5)):
        docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id int, text string, source string")
        assert [r.text for r in secret_forest.redact_secrets(docs).orderBy("doc_id").collect()] == expected


def test_clauses_decide_what_an_insult_weighs(spark):
    # Made-up clauses around a made-up insult.
    lexicon = clause_grammar.Lexicon({"zarkface$": 2.0})
    weigh = lambda text: clause_grammar.clause_features(text, lexicon)[2]
    plain = weigh("such a zarkface came here today")
    assert weigh("you are a zarkface came today") > plain and weigh("a zarkface is what you are") > plain
    for milder in ("this is not a zarkface today", "he said that a zarkface came", "such a zarkface today, he said", "you zarkface, somebody once called out"):
        assert 0 < weigh(milder) < plain
    assert weigh("It is not late. Such a zarkface! He said hello.") == plain
    grammar = ({"zarkface$": 2.0}, np.array([-2.0, 1.0, 1.0]))
    rows = spark.createDataFrame([("zarkface " * 9, 7, {"k": 1}), (None, 8, None), ("", 9, None)], "text string, toxicity int, `a.b` map<string,int>")
    got = clause_grammar.toxicity(rows, grammar)
    assert got.columns == ["text", "a.b", "toxicity"] and [r.toxicity > 0.5 for r in got.collect()] == [True, False, False]
    assert clause_grammar.toxicity(rows.limit(0), grammar).count() == 0


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = clause_grammar.run_clause_grammar(spark, folder).join(labels, "doc_id").where("held_out").select("doc_id", "predicted", "toxic").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in scored)
    caught = [r.predicted for r in scored if r.toxic]
    wrong = [r.predicted for r in scored if not r.toxic]
    assert sum(caught) / len(caught) > 0.9 and sum(wrong) / len(wrong) < 0.02
