import re
from collections import Counter

from bioscope.llm import quality
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark):
    got = {r["row"]["doc_id"]: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in quality.measured(documents(spark, ODD_TEXTS)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(ODD_TEXTS)}


def test_rules_drop_junk_and_keep_prose_with_all_columns(spark):
    # Made-up texts: varied prose, table junk and one repeated phrase.
    prose = " ".join(f"the river{i} is wide{i} and boat{i} was late{i}" for i in range(20))
    junk = " ".join(f"cell{i} | ### |" for i in range(60))
    docs = documents(spark, [prose, junk, "buy it now " * 40, "too short", None], clashing=True)
    kept = quality.apply_rules(docs)
    assert kept.schema == docs.schema
    assert [r.doc_id for r in kept.collect()] == [0]


def test_rule_table_is_a_parameter_and_empty_tables_work(spark):
    docs = documents(spark, ["a b " * 60 + "c", "longer words than those before here " * 30])
    rules = (quality.Rule("chars_per_word", high=2),)
    marks = {r["row"]["doc_id"]: r.passed for r in quality.measured(docs).withColumn("passed", quality.verdict(rules)).collect()}
    assert marks == {0: True, 1: False}
    assert quality.judged(docs.limit(0)).count() == 0


def test_repeated_lines_weigh_by_their_length(spark):
    # Made-up texts: a short line said twice around prose, and a long line said twice.
    prose = " ".join(f"the river{i} is wide{i} and boat{i} was late{i}" for i in range(20))
    docs = documents(spark, [f"Read more\n{prose}\nRead more", f"short\n{prose}\n{prose}"])
    rules = (quality.Rule("repeated_line_share", high=0.3),)
    assert [r.doc_id for r in quality.measured(docs).where(quality.verdict(rules)).select("row.*").collect()] == [0]
    assert [r.doc_id for r in quality.apply_rules(docs).collect()] == [0]


def test_plan_has_no_python(spark):
    plan = quality.judged(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
