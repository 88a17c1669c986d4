import math
import random
import re

from shoal.llm import quality_rules as q


def slow_measures(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), straight from the definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered)


def test_measures_match_definitions(spark):
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "x " * 30, "l1 é𝄞\n\nl1 é𝄞\n l1\n \n \n",
             "#*$%&|<> a|b", "a b c d e f g a b c d e f h c d e f h", "\x0b\x0ca\x0bb", "w1 w2 " * 4000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in q.judge_quality(docs).collect()}
    assert got == {i: slow_measures(t) for i, t in enumerate(texts)}


def test_thresholds_follow_the_group(spark):
    prose = [f"plain words number {i} stand here in a row and say nothing else at all {i * 7}" for i in range(10, 70)]
    code = [f"a{i} | b{i} | c{i} | d{i} | e{i} | f{i} | g{i} | h{i} | i{i} | j{i} | k" for i in range(10, 70)]
    rows = [(i, t, "en", "prose") for i, t in enumerate(prose)] + [(100 + i, t, "en", "tables") for i, t in enumerate(code)]
    rows += [(900, code[0], "en", "prose"), (901, "too short", "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    verdict = {r.doc_id: (r.kept, r.failed_rules) for r in q.judge_quality(docs, min_group=20).collect()}
    # bars are usual in tables and unusual in prose: no fixed cutoff gives both
    assert verdict.pop(900) == (False, ["symbol_share"]) and verdict.pop(901) == (False, ["base"])
    assert all(kept for kept, _ in verdict.values())
    kept = q.drop_low_quality(docs)
    assert kept.columns == docs.columns


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert q.judge_quality(docs).count() == 0 and q.drop_low_quality(docs).count() == 0


def test_one_document_less_changes_little(spark):
    prose = [(i, f"plain words number {i} stand here in a row and say nothing else at all {i * 7}", "en", "prose") for i in range(200)]
    code = [(500 + i, f"a{i} | b{i} | c{i} | d{i} | e{i} | f{i} | g{i} | h{i} | i{i} | j{i} | k", "en", "tables") for i in range(10, 29)]
    docs = spark.createDataFrame(prose + code, "doc_id long, text string, lang string, source string")
    assert all(r.kept for r in q.judge_quality(docs, min_group=19).collect())
    assert all(r.kept for r in q.judge_quality(docs, min_group=20).collect())


def test_thresholds_match_sorted_values(spark):
    """Small groups fit into a sketch whole, so its quantiles are those of the sorted values."""
    rng = random.Random(4)
    rows = [(lang, source, rng.random() ** 3) for lang, source, n in (("en", "web", 90), ("en", "code", 7), ("de", "web", 40)) for _ in range(n)]
    rule = q.Rule("symbol_share", 6.0, 0.01)
    got = {(r.lang, r.source): r.max_symbol_share for r in q.thresholds(
        spark.createDataFrame(rows, "lang string, source string, symbol_share double"), (rule,), min_group=50).collect()}

    def limit(values):
        values = sorted(values)
        middle, upper = (values[math.ceil(x * len(values)) - 1] for x in (0.5, 0.75))
        return upper + rule.width * max(upper - middle, rule.least), min(1, (len(values) / 50) ** 0.5)

    for lang, source in got:
        value = limit([x for *_, x in rows])[0]
        for group in ([x for a, _, x in rows if a == lang], [x for a, b, x in rows if (a, b) == (lang, source)]):
            own, trust = limit(group)
            value += trust * (own - value)
        assert abs(got[lang, source] - value) < 1e-9
    assert len(got) == 3
