"""The text around spans, read from short pieces, against slices of the whole text."""

from pyspark.sql import functions as F

from matchcast.llm.personal_data import CONTEXT, PIECE, with_context


def test_context_equals_slices_of_the_text(spark):
    text = "".join("a\U0001F600\nß7"[i * i % 5] for i in range(3 * PIECE))
    starts = [0, 1, CONTEXT, PIECE - 1, PIECE, PIECE + 1, PIECE + CONTEXT, 2 * PIECE, 3 * PIECE - 5]
    spans = [("number", start, end, "") for start in starts for end in (start + 1, start + 5, 3 * PIECE)]
    row = spark.createDataFrame([(text, spans)], "text string, spans array<struct<kind:string,start:int,end:int,value:string>>")
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    found = row.select(F.transform("spans", lambda span: with_context(pieces, span)).alias("spans")).first()["spans"]
    assert [(s["before"], s["after"]) for s in found] == [
        (text[max(start - CONTEXT, 0):start], text[end:end + 1]) for _, start, end, _ in spans
    ]
