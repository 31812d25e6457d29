"""The command line runs a whole job end to end."""

import os

from tidepool.__main__ import _parser, run


def test_words_job_from_the_command_line(spark, scratch):
    path = os.path.join(scratch, "words.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Absurd clouds\nabsent\n")
    run(_parser().parse_args(["words", "--text", path, "--out", os.path.join(scratch, "out")]), spark)
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 3


def test_producer_writes_to_a_topic_folder(spark, scratch, data_root):
    folder = os.path.join(scratch, "topic")
    run(_parser().parse_args(["feed-producer", "--tables", os.path.join(data_root, "sf0.001"), "--topic-folder", folder]), spark)
    assert spark.read.parquet(folder).count() == 20
