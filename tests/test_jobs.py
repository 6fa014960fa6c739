"""The file-to-file jobs: written lines, order, reports, overwrite and guards."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

import pytest

from linewise.plans import jobs
from linewise.sources.files import read_text_dir
from tests import brute


def part_lines(folder: str) -> list[str]:
    """Lines of the part files in name order (the order a sorted job wrote)."""
    out = []
    for f in sorted(glob.glob(f"{folder}/part-*")):
        with open(f, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_count_job(spark, odd_dir, workdir):
    out = f"{workdir}/wc"
    got = dict(jobs.word_count_job(spark, odd_dir, out).collect())
    want = brute.word_count(odd_dir)
    assert got == want
    written = part_lines(out)
    words = [line.rsplit("\t", 1)[0] for line in written]
    assert words == sorted(want, key=lambda w: w.encode("utf-8"))
    assert sum(int(line.rsplit("\t", 1)[1]) for line in written) == len(brute.tokens(odd_dir))


def test_output_is_replaced_and_input_protected(spark, odd_dir, workdir):
    out = f"{workdir}/wc"
    jobs.word_count_job(spark, odd_dir, out).count()
    with open(f"{out}/stale.txt", "w") as fh:
        fh.write("left over")
    jobs.word_count_job(spark, odd_dir, out).count()
    assert not os.path.exists(f"{out}/stale.txt")
    with pytest.raises(ValueError):
        jobs.word_count_job(spark, odd_dir, odd_dir)
    with pytest.raises(ValueError):
        jobs.word_count_job(spark, odd_dir, os.path.dirname(odd_dir))
    assert os.path.exists(f"{odd_dir}/corpus_files.parquet")


def test_text_directory_input(spark, workdir):
    root = f"{workdir}/corpus"
    os.makedirs(f"{root}/a/_temporary")
    files = {
        "a/part-0.txt": "\ufeffA a a,\r\n a  b \r\n",
        "a/part-1.txt": "x\ty\rlast",
        "a/_SUCCESS": "",
        "a/.part-0.txt.crc": "junk junk",
        "a/_temporary/attempt.txt": "stale stale",
    }
    for name, body in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    df = read_text_dir(spark, root)
    assert sorted(r.path for r in df.collect()) == ["a/part-0.txt", "a/part-1.txt"]
    got = dict(jobs.run_word_count(df, f"{workdir}/out").collect())
    assert got == {"A": 1, "a": 2, "a,": 1, "": 2, "b": 1, "x\ty": 1, "last": 1}
    with pytest.raises(ValueError):
        jobs.run_word_count(read_text_dir(spark, root), f"{root}/a")


def test_score_average_job(spark, odd_dir, workdir):
    out = f"{workdir}/avg"
    got = {r.name: r.average for r in jobs.score_average_job(spark, odd_dir, out).collect()}
    assert got == brute.score_average(odd_dir)
    names = [line.rsplit("\t", 1)[0] for line in part_lines(out)]
    assert names == sorted(names, key=lambda s: s.encode())
    invalid = [r for r in brute.score_rows(odd_dir) if not r[5]]
    assert len(part_lines(f"{out}/_invalid_lines")) == len(invalid)
    assert part_lines(f"{out}/_report/invalid_lines") == [f"invalid_lines\t{len(invalid)}"]


def test_max_value_job(spark, odd_dir, workdir):
    out = f"{workdir}/max"
    nums = [x[3] for x in brute.number_lines(odd_dir) if x[3] is not None]
    assert jobs.max_value_job(spark, odd_dir, out).first().max_value == max(nums)
    assert part_lines(out) == [str(max(nums))]
    bad = [x for x in brute.number_lines(odd_dir) if x[5]]
    assert len(part_lines(f"{out}/_invalid_lines")) == len(bad)


def test_max_value_of_only_empty_lines(spark, workdir):
    files = spark.createDataFrame([("n/part-0", "\n\n"), ("n/part-1", "")], "path string, content string")
    assert jobs.run_max_value(files, f"{workdir}/m").first().max_value is None


def test_student_clean_job(spark, odd_dir, workdir):
    out = f"{workdir}/clean"
    got = Counter(tuple(r) for r in jobs.student_clean_job(spark, odd_dir, out).collect())
    ls = brute.lines(odd_dir, "student_files")
    valid = {tuple(brute.java_split(v, ",")) for _, _, v in ls if brute.student_valid(v)}
    assert got == Counter(valid)
    n_bad = sum(1 for _, _, v in ls if not brute.student_valid(v))
    assert part_lines(f"{out}/_report/invalid_records") == [f"invalid_records\t{n_bad}"]


def test_student_rules_on_made_up_lines(spark, workdir):
    # Made-up lines covering each rejection rule.
    content = "\n".join(["a,,c", "a,,c", "a,b,", "a,b,c,d", '"a,x",b,c', "", "a,b,c", "a,b,c,,", "a, ,c"]) + "\n"
    files = spark.createDataFrame([("s/part-0", content)], "path string, content string")
    got = sorted(tuple(r) for r in jobs.run_student_clean(files, f"{workdir}/s").collect())
    assert got == [("a", " ", "c"), ("a", "b", "c")]
    assert part_lines(f"{workdir}/s/_report/invalid_records") == ["invalid_records\t6"]


def test_pair_sort_job(spark, odd_dir, workdir):
    out = f"{workdir}/pairs"
    got = [tuple(r) for r in jobs.pair_sort_job(spark, odd_dir, out).collect()]
    want = sorted(brute.pairs(odd_dir), key=lambda p: (p[0], -p[1]))
    assert got == want
    assert [tuple(map(int, line.split(","))) for line in part_lines(out)] == want


def test_phone_region_job(spark, odd_dir, workdir):
    got = jobs.phone_region_job(spark, odd_dir, f"{workdir}/phones").collect()
    flows = brute.rows(odd_dir, "phone_flows")
    assert Counter((r.flow_id, r.region) for r in got) == Counter((r["flow_id"], brute.phone_region(r["phone"])) for r in flows)
    assert spark.sql("SELECT phone_region(13712345678) AS r").first().r == "shanghai"


def test_logins_by_country_job(spark, odd_dir, workdir):
    out = f"{workdir}/by_place"
    got = Counter(tuple(r) for r in jobs.logins_by_country_job(spark, odd_dir, out).collect())
    logins = brute.rows(odd_dir, "logins")
    assert got == Counter((r["user_id"], r["login_time"], r["login_place"]) for r in logins)
    folders = [d for d in os.listdir(out) if d.startswith("place=")]
    places = {r["login_place"] for r in logins}
    named = {p for p in places if p}
    assert len(folders) == len(named) + (1 if len(places) > len(named) else 0)
    lines = []
    for d in folders:
        lines += part_lines(f"{out}/{d}")
    assert len(lines) == len(logins)
    expect = Counter(",".join(x or "" for x in (r["user_id"], r["login_time"], r["login_place"])) for r in logins)
    assert Counter(lines) == expect


def test_top_item_and_lines_jobs(spark, odd_dir, workdir):
    items = brute.rows(odd_dir, "order_items")
    best = {}
    for r in items:
        if r["price"] is None:
            continue
        cur = best.get(r["order_id"])
        if cur is None or (-r["price"], r["item_id"].encode()) < (-cur[1], cur[0].encode()):
            best[r["order_id"]] = (r["item_id"], r["price"])
    got = {r.order_id: (r.item_id, r.price) for r in jobs.top_item_per_order_job(spark, odd_dir, f"{workdir}/top").collect()}
    assert got == best
    out = f"{workdir}/top3"
    got = jobs.top3_lines_per_order_job(spark, odd_dir, out).collect()
    lines = [r for r in brute.rows(odd_dir, "order_lines") if r["price"] is not None and r["quantity"] is not None]
    per = defaultdict(list)
    for r in lines:
        per[r["order_id"]].append(r)
    want = Counter()
    for o, rs in per.items():
        rs.sort(key=lambda r: (-(r["price"] * r["quantity"]), r["product"].encode(), -r["price"]))
        for k, r in enumerate(rs[:3], 1):
            want[(o, r["user_id"], r["product"], r["price"], r["quantity"], r["price"] * r["quantity"], k)] += 1
    assert Counter(tuple(r) for r in got) == want
    assert len(part_lines(out)) == len(got)


def test_splittable_line_reader_matches_whole_files(spark, odd_dir, workdir):
    from linewise.sources.files import read_text_lines

    root = f"{workdir}/corpus"
    for r in brute.rows(odd_dir, "corpus_files"):
        path = f"{root}/{r['path']}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["content"])
    got = Counter((r.path, r.value) for r in read_text_lines(spark, root).collect())
    assert got == Counter((p, v) for p, _, v in brute.lines(odd_dir, "corpus_files"))
    counts = dict(jobs.run_word_count_on_lines(read_text_lines(spark, root), f"{workdir}/wc").collect())
    assert counts == brute.word_count(odd_dir)


def test_paths_with_spaces_and_symbols(spark, workdir):
    from linewise.sources.files import read_text_lines

    root = f"{workdir}/my corpus"
    os.makedirs(f"{root}/sub dir")
    os.makedirs(f"{root}/中文")
    with open(f"{root}/sub dir/p+0 %.txt", "w") as fh:
        fh.write("a b\n")
    with open(f"{root}/中文/文件.txt", "w") as fh:
        fh.write("c\n")
    want = ["sub dir/p+0 %.txt", "中文/文件.txt"]
    assert sorted(r.path for r in read_text_dir(spark, root).collect()) == want
    assert sorted(r.path for r in read_text_lines(spark, root).collect()) == want


def test_guard_sees_inputs_with_spaces(spark, workdir):
    root = f"{workdir}/in put"
    os.makedirs(root)
    with open(f"{root}/a.txt", "w") as fh:
        fh.write("x\n")
    with pytest.raises(ValueError):
        jobs.run_word_count(read_text_dir(spark, root), root)
    assert os.path.exists(f"{root}/a.txt")
