"""Text-dataset queries against plain-Python models, on tables with odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from linewise.plans import text
from tests import brute


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_read_corpus_lines(spark, odd_dir):
    got = as_counter(text.read_corpus_lines(spark, odd_dir))
    assert got == Counter(brute.lines(odd_dir, "corpus_files"))
    assert not any("\n" in v or "\r" in v for _, _, v in got)


def test_tokenize_corpus(spark, odd_dir):
    assert as_counter(text.tokenize_corpus(spark, odd_dir)) == Counter(brute.tokens(odd_dir))


def test_word_count_normalized(spark, odd_dir):
    got = dict(text.word_count_normalized(spark, odd_dir).collect())
    assert got == brute.normalized_words(odd_dir)


def test_word_file_frequency_and_top_words(spark, odd_dir):
    toks = [t for t in brute.tokens(odd_dir) if t[3] != ""]
    files = defaultdict(set)
    count = Counter()
    per_file = defaultdict(Counter)
    for p, _, _, w in toks:
        files[w].add(p)
        count[w] += 1
        per_file[p][w] += 1
    got = {r.word: (r.files, r["count"]) for r in text.word_file_frequency(spark, odd_dir).collect()}
    assert got == {w: (len(files[w]), count[w]) for w in count}
    top = {(r.path, r.rank): (r.word, r["count"]) for r in text.top_words_per_file(spark, odd_dir).collect()}
    want = {}
    for p, c in per_file.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10], 1):
            want[(p, i)] = (w, n)
    assert top == want


def test_word_bigram_count(spark, odd_dir):
    got = {(r["first"], r["second"]): r["count"] for r in text.word_bigram_count(spark, odd_dir).collect()}
    assert got == brute.bigrams(odd_dir)


def test_repeated_lines(spark, odd_dir):
    lines = [(p, v) for p, _, v in brute.lines(odd_dir, "corpus_files") if v.strip() != ""]
    copies = Counter(v for _, v in lines)
    files = defaultdict(set)
    for p, v in lines:
        files[v].add(p)
    want = {v: (c, len(files[v])) for v, c in copies.items() if c >= 2}
    got = {r.value: (r.copies, r.files) for r in text.repeated_lines(spark, odd_dir).collect()}
    assert got == want


def test_corpus_file_profile(spark, odd_dir):
    got = {r.path: tuple(r)[1:] for r in text.corpus_file_profile(spark, odd_dir).collect()}
    want = {}
    for r in brute.rows(odd_dir, "corpus_files"):
        if brute.is_marker(r["path"]):
            continue
        c = r["content"]
        ls = brute.split_lines(c)
        sizes = [len(brute.java_split(v, " ")) for v in ls]
        idx = [(c.find(e), e) for e in ("\r\n", "\n", "\r") if c.find(e) >= 0]
        end = None
        if idx:
            pos = min(i for i, _ in idx)
            end = "crlf" if c[pos : pos + 2] == "\r\n" else ("lf" if c[pos] == "\n" else "cr")
        want[r["path"]] = (c.startswith("\ufeff"), end, len(ls), sum(1 for v in ls if v == ""), sum(sizes), max(sizes, default=0))
    assert got == want


def test_approx_words(spark, odd_dir):
    exact = brute.word_count(odd_dir)
    est = text.approx_distinct_words(spark, odd_dir).first().words
    assert brute.approx_ok(est, len(exact), 0.02)
    nonempty = {w: c for w, c in exact.items() if w != ""}
    total = sum(nonempty.values())
    heavy = {r.word: r.est_count for r in text.approx_heavy_words(spark, odd_dir).collect()}
    for w, c in nonempty.items():
        if c >= 0.001 * total:
            assert w in heavy
    for w, c in heavy.items():
        assert nonempty[w] >= 0.0005 * total
        assert abs(c - nonempty[w]) <= 0.0005 * total


def test_documents_word_count(spark, odd_dir):
    got = dict(text.documents_word_count(spark, odd_dir).collect())
    assert got == brute.documents_word_count(odd_dir)


def test_score_queries(spark, odd_dir):
    parsed = brute.score_rows(odd_dir)
    assert as_counter(text.parse_score_lines(spark, odd_dir)) == Counter(parsed)
    valid = [(s, n, v) for _, _, s, n, v, ok in parsed if ok]
    acc = defaultdict(list)
    by_name = defaultdict(list)
    for s, n, v in valid:
        acc[(s, n)].append(v)
        by_name[n].append(v)
    exact = {r.name: (r.average, r.scores) for r in text.score_average_exact(spark, odd_dir).collect()}
    assert exact.keys() == by_name.keys()
    for n, v in by_name.items():
        assert brute.isclose(exact[n][0], sum(v) / len(v)) and exact[n][1] == len(v)
    per = {(r.subject, r.name): (r.scores, r.average) for r in text.score_average_per_subject(spark, odd_dir).collect()}
    assert per == {k: (len(v), float(brute.trunc_div(sum(v), len(v)))) for k, v in acc.items()}
    best = {(r.subject, r.name, r.score) for r in text.score_best_per_subject(spark, odd_dir).collect()}
    tops = defaultdict(lambda: -(2**40))
    for s, n, v in valid:
        tops[s] = max(tops[s], v)
    assert best == {(s, n, v) for s, n, v in valid if v == tops[s]}
    ranks = {(r.subject, r.name): r.rank for r in text.score_rank_per_subject(spark, odd_dir).collect()}
    for (s, n), (_, avg) in per.items():
        assert ranks[(s, n)] == 1 + len({a for (s2, _), (_, a) in per.items() if s2 == s and a > avg})
    table = {r.name: tuple(r)[1:] for r in text.score_table_by_name(spark, odd_dir).collect()}
    subjects = ("english", "math", "physics", "chemistry", "history", "biology")
    names = {n for (s, n) in per if s in subjects}
    assert table == {n: tuple(per[(s, n)][1] if (s, n) in per else None for s in subjects) for n in names}
    hist = {(r.subject, r.band): r.scores for r in text.score_histogram(spark, odd_dir).collect()}
    assert hist == dict(Counter((s, v // 10) for s, _, v in valid))


def test_score_invalid_lines(spark, odd_dir):
    want = {}
    for p, n, v in brute.lines(odd_dir, "score_files"):
        f = brute.java_split(v, " ")
        if len(f) >= 2 and brute.parse_int(f[1], 32) is not None:
            continue
        if v == "":
            reason = "empty"
        elif len(f) < 2:
            reason = "fields"
        elif brute.parse_int(f[1], 1000) is not None:
            reason = "range"
        else:
            reason = "number"
        want[(p, n)] = (v, reason)
    got = {(r.path, r.line_no): (r.value, r.reason) for r in text.score_invalid_lines(spark, odd_dir).collect()}
    assert got == want


def test_number_queries(spark, odd_dir):
    ls = brute.number_lines(odd_dir)
    assert as_counter(text.drop_empty_number_lines(spark, odd_dir)) == Counter((p, n, v) for p, n, v, *_ in ls if v != "")
    per = defaultdict(lambda: [None, 0, 0, 0])
    for p, _, _, num, empty, bad in ls:
        t = per[p]
        if num is not None:
            t[0] = num if t[0] is None else max(t[0], num)
            t[1] += 1
        t[2] += empty
        t[3] += bad
    got = {r.path: tuple(r)[1:] for r in text.number_max_per_file(spark, odd_dir).collect()}
    assert got == {p: tuple(v) for p, v in per.items()}
    nums = [x[3] for x in ls if x[3] is not None]
    s = text.number_summary(spark, odd_dir).first()
    assert (s.min_value, s.max_value, int(s.total), s.valid_lines, s.empty_lines, s.invalid_lines) == (
        min(nums), max(nums), sum(nums), len(nums), sum(x[4] for x in ls), sum(x[5] for x in ls))


def test_student_queries(spark, odd_dir):
    ls = brute.lines(odd_dir, "student_files")
    three = [(p, n, v) for p, n, v in ls if len(brute.java_split(v, ",")) == 3]
    assert as_counter(text.student_field_count_filter(spark, odd_dir)) == Counter(three)
    valid = [(p, n, *brute.java_split(v, ",")) for p, n, v in ls if brute.student_valid(v)]
    assert as_counter(text.student_required_fields(spark, odd_dir)) == Counter(valid)
    invalid = text.student_invalid_count(spark, odd_dir).first().invalid_records
    assert invalid == len(ls) - len(valid)
    records = Counter(tuple(v[2:]) for v in valid)
    majors = Counter(m for (_, _, m) in records)
    assert dict(text.students_per_major(spark, odd_dir).collect()) == dict(majors)
    rep = {tuple(r)[:3]: r.copies for r in text.student_repeats(spark, odd_dir).collect()}
    assert rep == {k: c for k, c in records.items() if c >= 2}


def test_pair_queries(spark, odd_dir):
    ps = brute.pairs(odd_dir)
    by_first = defaultdict(list)
    for a, b in ps:
        by_first[a].append(b)
    got = {r["first"]: tuple(r)[1:] for r in text.pair_group_stats(spark, odd_dir).collect()}
    assert got == {a: (len(v), len(set(v)), min(v), max(v)) for a, v in by_first.items()}
    top = {(r["first"], r.rank): r.second for r in text.pair_top_seconds(spark, odd_dir).collect()}
    want = {(a, i): s for a, v in by_first.items() for i, s in enumerate(sorted(set(v), reverse=True)[:3], 1)}
    assert top == want


@pytest.mark.parametrize("q", ["read_corpus_lines", "number_summary", "student_invalid_count"])
def test_queries_run_on_small_scale(spark, small_dir, q):
    assert getattr(text, q)(spark, small_dir).count() >= 1


def test_quarantine_queries(spark, odd_dir):
    bad_numbers = Counter((p, n, v) for p, n, v, _, _, bad in brute.number_lines(odd_dir) if bad)
    assert as_counter(text.number_invalid_lines(spark, odd_dir)) == bad_numbers
    ls = brute.lines(odd_dir, "pair_files")
    good = set()
    for p, n, v in ls:
        f = brute.java_split(v, ",")
        if len(f) >= 2 and brute.parse_int(f[0].strip(" "), 32) is not None and brute.parse_int(f[1].strip(" "), 32) is not None:
            good.add((p, n))
    assert as_counter(text.pair_invalid_lines(spark, odd_dir)) == Counter((p, n, v) for p, n, v in ls if (p, n) not in good)
    want = Counter()
    for p, n, v in brute.lines(odd_dir, "student_files"):
        f = brute.java_split(v, ",")
        if len(f) != 3:
            want[(p, n, v, "fields")] += 1
        elif not all(f):
            want[(p, n, v, "empty_field")] += 1
    assert as_counter(text.student_invalid_lines(spark, odd_dir)) == want
