"""Licence notices and their labels. All texts are made up for the tests."""

from hiringlake.llm.licences import licence_scan

FULL = {
    "proprietary": "All rights reserved. No part may be reproduced without permission.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "mpl": "Subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}


def _labels(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licence_scan(docs).orderBy("doc_id").collect()]


def test_short_notices_keep_their_label_beside_long_ones(spark):
    short = ["Our story. All rights reserved.", "Licensed under CC BY 4.0", "Code under the BSD license", "Nothing reserved here"]
    assert _labels(spark, short + list(FULL.values())) == ["proprietary", "cc-by", "bsd", "", *FULL]


def test_every_notice_of_a_file_is_found(spark):
    assert _labels(spark, [" ".join(FULL.values()), *FULL.values()]) == ["bsd,cc-by,mpl,proprietary", *FULL]
