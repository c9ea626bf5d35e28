"""Column expressions on small hand-made rows, including odd ones."""

from pyspark.sql import functions as F

from kilim.functions.area import fabric_area, lane_count
from kilim.functions.numbers import clip, locale_number, plain_decimal, signed_divide
from kilim.functions.text import WHITE_SPACE, clean_collection, code_letters, code_numbers, collapse_spaces, trim_unicode
from kilim.plans.ledger import size_length


def one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_clean_collection(spark):
    got = one(spark, clean_collection("v"), ["LUNA_K", "LUNA.", "LUNA._K", "LUNA GREY", "LUNA_K.", "LUNA BLUE STAR",
                                              "LUNA_GREY", "luna grey", None, "BEJ", "LUNA GREEN "])
    assert got == ["LUNA", "LUNA", "LUNA", "LUNA", "LUNA_K", "LUNA  STAR", "LUNA_GREY", "luna grey", None, "", "LUNA"]


def test_clean_collection_removes_one_end_and_only_whole_words(spark):
    labels = ["LUNA_K_M", "LUNA..", "LUNA.._M", "_K", "._M", "BLUE_K", "BLUEBLUE", "BLUE.BEJ._K", "LUNA\n", ""]  # made up
    assert one(spark, clean_collection("v"), labels) == ["LUNA_K", "LUNA.", "LUNA.", "", "", "", "BLUEBLUE", ".", "LUNA", ""]
    assert one(spark, clean_collection("v", (), ()), ["LUNA_K", "BLUE."]) == ["LUNA_K", "BLUE"]


def test_locale_and_plain_numbers(spark):
    assert one(spark, locale_number("v"), ["1 234,5", "1 234 567,50", "-12,5", "n/a", "", None, "1,2,3"]) == [
        1234.5, 1234567.5, -12.5, None, None, None, None]
    assert one(spark, plain_decimal("v"), ["7.36", "1,5", "#N/A", "nan", "12d", "-3", None]) == [7.36, None, None, None, None, -3.0, None]


def test_size_length(spark):
    got = one(spark, size_length("v"), ["200X300", "200x300", "OVAL", "160X230X", "120XR", None, "400X2500", "КРУГ 200"])
    assert got == [300, None, None, None, None, None, 2500, None]


def test_clip_and_signed_divide(spark):
    assert one(spark, clip("v", 40000.0, 700000.0), [10.0, 50000.0, 900000.0, None], "v double") == [40000.0, 50000.0, 700000.0, None]
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (6.0, 2.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(signed_divide("a", "b")).collect()] == [float("inf"), float("-inf"), None, 3.0, None]


def test_codes(spark):
    df = spark.createDataFrame([("AB12-c034",), ("AR-010023",), (None,)], "v string")
    got = df.select(code_letters("v"), code_numbers("v")).collect()
    assert [tuple(r) for r in got] == [("ABc", "12_034"), ("AR", "010023"), (None, None)]


def test_trim_and_collapse(spark):
    got = one(spark, trim_unicode("v"), ["  a b  ", "", None])
    assert got == ["a b", "", None]
    assert one(spark, collapse_spaces("v"), ["  A   B  "]) == ["A B"]


def test_lanes_and_fabric(spark):
    df = spark.createDataFrame(
        [("400", 0.0, 1000.0, None, None, None), ("200x180", 20.0, 1000.0, 900.0, 800.0, None),
         ("100x100x180", 20.0, 1000.0, 1000.0, 900.0, 700.0), ("90x90x90x90", 10.0, 1000.0, 1.0, 1.0, 1.0),
         (None, 10.0, 1000.0, None, None, None), ("200X200", 10.0, 1000.0, None, None, None),
         ("200x180", 20.0, 1000.0, 900.0, None, None)],
        "path_def string, fabric_cm double, length_cm double, lane1_cm double, lane2_cm double, lane3_cm double",
    )
    got = df.select(lane_count("path_def"), fabric_area("path_def", "fabric_cm", "length_cm")).collect()
    assert [r[0] for r in got] == [1, 2, 3, 4, 1, 1, 2]
    areas = [None if r[1] is None else round(r[1], 6) for r in got]
    assert areas == [0.0, 2.03, 2.04, None, 1.0, 1.0, None]


def test_white_space_is_what_unicode_says(spark):
    rows = spark.createDataFrame([(chr(i),) for i in range(1, 0x3100)], "v string")
    assert "".join(r.v for r in rows.where(F.col("v").rlike(r"(?U)^\s\z")).orderBy("v").collect()) == WHITE_SPACE
    assert one(spark, trim_unicode("v"), [f"{WHITE_SPACE}a{WHITE_SPACE}b{WHITE_SPACE}"]) == [f"a{WHITE_SPACE}b"]
