"""Intermediate tables leave no shuffle files behind."""

import time

from tripcast.llm.texts import SHUFFLE_CLEANUP, staged


def shuffled(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_a_staged_table_drops_its_shuffle_files(spark):
    before, setting = shuffled(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = staged(spark.range(1000).repartition(5, "id"), "numbers")
    until = time.time() + 20
    while shuffled(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert table.count() == 1000
