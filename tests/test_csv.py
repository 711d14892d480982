"""CSV parsing of uploaded files and CSV folder round trips (made-up rows)."""

import os

import pytest

from ratewatch.plans import uploads
from ratewatch.sources import csv_ranges, stores
from ratewatch.sources.csv_folder import read_csv_folder, write_csv_folder
from ratewatch.sources.csv_text import parse_csv_contents, parse_file

HEADER = b"id,subreddit,created_utc,score\n"
CONTENT = (
    b"id,subreddit,body,created_utc,score,author\r\n"
    b'1,news,"two\nlines",100,5,a\r\n'
    b'2, padded ,"say ""hi""\r\nthere",200,1,b\r\n'
    b"3,,trailing\\,300,2,c\r\n"
    b'4,"",x,1e999,2,d\r\n'
    b"\r\n"
    b"5,bad\xffbyte,y,400,3,e\r\n"
    b"6,short\r\n"
    b"7,long,z,500,4,f,extra,more\r\n"
)


def test_parse_file_vectors():
    recs = parse_file(CONTENT)
    assert [r[0] for r in recs] == [1, 2, 3, 4, 5, 6, 7]
    by_id = {r[2][0]: r for r in recs}
    assert by_id["1"][2][2] == "two\nlines"
    assert by_id["2"][2][1] == " padded " and by_id["2"][2][2] == 'say "hi"\r\nthere'
    assert by_id["3"][2][1] is None and by_id["3"][2][2] == "trailing\\"
    assert by_id["4"][2][1] is None
    assert by_id["5"][2][1] == "bad�byte"
    assert by_id["6"][1] == 2 and by_id["6"][2][2:] == [None, None, None, None]
    assert by_id["7"][1] == 8 and by_id["7"][2][5] == "f"


def test_header_order_does_not_matter(spark):
    other = b"author,created_utc,subreddit,score,body,id\nq,10,k,1,txt,9\n"
    files = spark.createDataFrame([(1, bytearray(CONTENT)), (2, bytearray(other))], "file_id bigint, content binary")
    rows = {(r.file_id, r.record_no): r for r in parse_csv_contents(files).collect()}
    assert rows[(2, 1)].asDict() == {"file_id": 2, "record_no": 1, "n_fields": 6, "id": "9", "subreddit": "k",
                                     "body": "txt", "created_utc": "10", "score": "1", "author": "q"}
    assert len(rows) == 8


def test_csv_folder_round_trip(spark, scratch):
    values = ["plain", " padded ", "quote \" inside", "line\nfeed", "crlf\r\nend", "back\\slash\\", "ünï 😀", "", None,
              "x" * 200_000, ",comma,"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq bigint, body string")
    write_csv_folder(df, f"{scratch}/out")
    back = {int(r.seq): r.body for r in read_csv_folder(spark, f"{scratch}/out").collect()}
    for i, v in enumerate(values):
        assert back[i] == (None if v == "" else v), repr(v)[:40]


def test_each_invalid_byte_becomes_one_replacement():
    recs = parse_file(b"id,subreddit\n1,a\xe2\x82b\xff\n")
    assert recs[0][2][1] == "a��b�"


def test_lone_carriage_return_is_a_character():
    recs = parse_file(b'id,subreddit,body\r\n1,a\rb,"x\ry"\r\n2,c,d\n')
    assert [(r[0], r[1], r[2][:3]) for r in recs] == [(1, 3, ["1", "a\rb", "x\ry"]), (2, 3, ["2", "c", "d"])]


def test_export_from_a_folder_keeps_file_and_record_order(spark, scratch):
    for name, content in {"10": HEADER + b"z,k,5,1\n", "2": CONTENT, "3": HEADER}.items():
        with open(f"{scratch}/{name}.csv", "wb") as out:
            out.write(content)
    rows = sorted(uploads.load_csv_export(spark, scratch).collect())
    assert [(r.seq, r.file_id, r.id, r.slice) for r in rows] == [
        *[(n, 2, str(n), "history") for n in range(1, 7)], (7, 2, "7", "live"), (8, 10, "z", "live")]
    assert uploads.load_csv_export(spark, f"{scratch}/10.csv").count() == 1
    with pytest.raises(ValueError):
        uploads.load_csv_export(spark, f"{scratch}/3.csv")
    os.link(f"{scratch}/3.csv", f"{scratch}/again-003.csv")
    with pytest.raises(ValueError):
        uploads.load_csv_export(spark, scratch)


@pytest.mark.parametrize("range_bytes", [25, 1000])
def test_files_are_parsed_in_ranges(spark, scratch, range_bytes):
    odd = (b'id,"sub""reddit",subreddit,body\n1,a"b,c"",d\n\n2,"x\n""\n"","\ny",k,"z"q"\n3,"' + b"long\r\n" * 30 + b'",",",\r\n'
           b'4,bad\xff\xe2\x82,lone\rcr,"5,6\n')
    contents = {1: CONTENT, 2: odd, 3: odd + b"open", 4: HEADER, 5: b"", 6: b'"id\n",id\n"a\nb",7'}
    for n, content in contents.items():
        with open(f"{scratch}/{n}.csv", "wb") as out:
            out.write(content)
    table = spark.createDataFrame([(n, bytearray(c)) for n, c in contents.items()], "file_id long, content binary")
    found = csv_ranges.read_csv_files(spark, scratch, f"{scratch}/work", range_bytes).collect()
    assert sorted(found, key=lambda r: r[:2]) == sorted(parse_csv_contents(table).collect(), key=lambda r: r[:2])


def test_long_files_come_in_several_chunks(spark):
    content = HEADER + b"".join(b"%d,k,5,1\n" % n for n in range(25_000))
    files = spark.createDataFrame([(1, bytearray(content))], "file_id bigint, content binary")
    assert parse_csv_contents(files).selectExpr("count(distinct id)", "max(record_no)").first()[:] == (25_000, 25_000)


def test_upload_merge_survives_a_failure_halfway(spark, scratch):
    base = spark.createDataFrame([("k", 2, 0, 10, 0.0, 1.0)], "subreddit string, total_comments long, earliest_ts long, "
                                 "latest_ts long, hours_covered double, avg_comments_per_hour double")
    stores.write_baseline(base, f"{scratch}/baseline")
    stores.write_baseline(base, f"{scratch}/baselines/1_failed")  # its list of files was never written

    def merge(*files):
        table = spark.createDataFrame([(n, bytearray(HEADER + rows)) for n, rows in files], "file_id bigint, content binary")
        return [(r.subreddit, r.total_comments, r.latest_ts) for r in uploads.merge_uploads(spark, scratch, table).collect()]

    first, second = (1, b"a,k,20,1\n"), (2, b"b,k,30,1\nc,k,40,1\n")
    assert merge(first) == merge(first) == [("k", 3, 20)]
    assert merge(first, second) == merge(second) == [("k", 5, 40)]


def test_uploads_with_only_a_header_give_no_rows(spark, scratch):
    files = spark.createDataFrame([(1, "a.csv", None, bytearray(HEADER))],
                                  "file_id long, path string, uploaded_at timestamp, content binary")
    files.write.parquet(f"{scratch}/upload_files.parquet")
    assert uploads.read_uploaded_csv(spark, scratch).collect() == []
