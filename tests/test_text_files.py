import re

from oracle import rows_of

from tessera.sources.delimited import MEMBER_LAYOUT
from tessera.sources.text_files import read_lines, read_purchase_files, read_record_files, read_upload_files
from tessera.sources.uploads import header_names


def test_line_numbers_survive_many_splits(spark, tmp_path):
    words = ["alpha", "", "  ", "Spark sees é and 字", "tab\there", "last"]
    body = "\n".join(f"{i}:{words[i % len(words)]}" if i % 7 else "" for i in range(400))
    (tmp_path / "a.txt").write_text(body + "\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("one\r\ntwo\r\n\r\nfour", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = rows_of(read_lines(spark, str(tmp_path)).orderBy("file_name", "line_no"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = []
    for name in ("a.txt", "b.txt"):
        text = (tmp_path / name).read_text(encoding="utf-8")
        parts = re.split(r"\r\n|\r|\n", text)
        if parts and parts[-1] == "":
            parts = parts[:-1]
        expected += [(name, i + 1, line) for i, line in enumerate(parts)]
    assert [(f.rsplit("/", 1)[-1], n, line) for f, n, line in got] == expected


def test_file_readers_give_the_job_inputs(spark, tmp_path):
    # Made-up files for the test, with malformed lines on purpose.
    (tmp_path / "p").mkdir()
    (tmp_path / "p" / "day=001.csv").write_text("ann,mug,4.50\nbo,pen,free\n\ncy,cup,1\n")
    assert sorted((r.user_name, r.product, str(r.price)) for r in read_purchase_files(spark, str(tmp_path / "p")).collect()) == [
        ("ann", "mug", "4.50"),
        ("cy", "cup", "1.00"),
    ]
    (tmp_path / "u").mkdir()
    (tmp_path / "u" / "u.user").write_text("1|24|M|technician|85711\n2|x|F|other|94043\n")
    assert rows_of(read_record_files(spark, str(tmp_path / "u"), MEMBER_LAYOUT)) == [(1, 24, "M", "technician", "85711")]
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "orders.csv").write_text('order id,"unit price"\n1,2\n')
    names = [(r.position, r.column_name) for r in header_names(read_upload_files(spark, str(tmp_path / "c"))).orderBy("position").collect()]
    assert names == [(1, "orderid"), (2, "unitprice")]
