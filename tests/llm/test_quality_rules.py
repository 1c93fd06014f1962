"""Quality measures against plain Python over small rows."""

import random

from tessera.llm.quality_rules import apply_quality_rules


def measures(text):
    words = [w.decode() for w in (text or "").encode().split()]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_measures_match_plain_python(spark):
    rnd = random.Random(1)
    clean = " ".join(rnd.choice(["the", "and", "of", "thinor", "éaux", "wherre"]) + rnd.choice(["", ".", str(rnd.randrange(99))]) for _ in range(300))
    texts = [
        clean, clean[:900] + "\n" + clean[:600], "a b c d e f g h " * 9, "a " * 7, "a " * 8, "a " * 9, "one\ntwo\n\n one\none\n \none\x0btwo", "", None, " \t\r\n\x0c",
        "### menu | about | <b> 100% &amp; $5 * \U0001f600\U0001f600 " * 4, "x y z \x1fq", "x" * 30000, " ".join(map(str, range(9000))) + " end" * 5, clean, "tail\n\n",
    ]
    documents = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n_words int")
    got = {r.doc_id: r for r in apply_quality_rules(documents).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), (i, text)
    assert got[0].kept and not got[2].kept and not got[7].kept and not got[8].kept and not got[10].kept


def test_rules_are_a_parameter(spark):
    documents = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(40)))], "doc_id long, text string")
    assert not apply_quality_rules(documents).first().kept  # no stop words
    assert apply_quality_rules(documents, rules=()).first().kept
    assert apply_quality_rules(documents.limit(0)).count() == 0
