"""Find paragraphs that state a licence, and name the licence family.

A sparse logistic regression over the words and word pairs of well-known notices classifies each
paragraph, with one more class for text that is no licence.  It is trained on parts of the notices
against all other paragraphs of the corpus, which also tell the probability a prediction needs.
Paragraphs that hold the same of these words and pairs are trained on as one row with a weight, so
the training is far smaller than the corpus.  A prediction only counts when enough of the
paragraph's wording is found in a notice of that family.  All of it are DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import read_documents, stored

# What all other paragraphs of a corpus weigh together, where a part of a notice weighs 1.
OTHER_WEIGHT = 2_000
FALSE_ALARMS = 0.0005
MIN_PROBABILITY = 0.5
MIN_SHARED = 0.5
NONE = "none"

# Wording of the usual short notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        "You should have received a copy of the GNU General Public License along with this program"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met", "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by": [
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License"],
    "public-domain": [
        "This work is dedicated to the public domain.", "Released into the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain"],
    "proprietary": [
        "All rights reserved. No part of this publication may be reproduced, distributed or transmitted in any form "
        "without the prior written permission of the publisher", "Copyright. All rights reserved."],
}
# Headings that name a licence when they are a whole paragraph.
TITLES = {
    "apache": ["Apache License", "Apache License 2.0", "Apache License, Version 2.0"],
    "mit": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "gpl": ["GNU General Public License", "GNU GPL v2", "GNU GPL v3", "GNU General Public License v3.0"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"],
    "cc-by": ["CC BY 4.0", "CC BY-SA 4.0"],
    "public-domain": ["CC0 1.0 Universal", "The Unlicense"],
    "proprietary": ["All rights reserved"],
}
# Identifiers of the SPDX licence list, as source files name them in a tag.
SPDX_TAG = "SPDX-License-Identifier:"
SPDX_NAMES = {
    "apache": ["Apache-2.0"], "mit": ["MIT"],
    "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "mpl": ["MPL-2.0"],
    "cc-by-nc": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"], "cc-by": ["CC-BY-4.0", "CC-BY-SA-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}
FAMILIES = [*NOTICES, NONE]


def titles_of(family: str) -> list[str]:
    """Short paragraphs that name the licence family on their own."""
    return TITLES[family] + [f"{SPDX_TAG} {name}" for name in SPDX_NAMES.get(family, [])]


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def runs(words: Column, n: int) -> Column:
    """Runs of ``n`` neighbouring words, joined by spaces; fewer words give none."""
    joined = words
    for i in range(1, n):
        joined = F.zip_with(joined, F.slice(words, F.lit(i + 1), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(F.size(words) >= n, F.slice(joined, F.lit(1), F.size(words) - n + 1)).otherwise(
        F.array().cast("array<string>"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph`` (from 0) and ``text`` of every line with a letter or digit."""
    return docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias(
        "paragraph", "text")).where(F.col("text").rlike(r"[\p{L}\p{N}]"))


def notice_parts() -> list[tuple[float, str]]:
    """Class number and text of every title and notice, and of a notice's parts of six words and more."""
    rows = set()
    for label, family in enumerate(NOTICES):
        for notice in NOTICES[family]:
            words = notice.split()
            rows |= {(float(label), " ".join(words[i:i + n])) for n in (6, 9, 14, len(words))
                     for i in range(0, max(1, len(words) - n + 1), 2)}
        rows |= {(float(label), title) for title in titles_of(family)}
    return sorted(rows)


def notice_terms() -> list[str]:
    """The distinct words and pairs of neighbouring words of all notices and titles."""
    terms = set()
    for _, text in notice_parts():
        words = re.findall(r"[^\W_]+", text.lower())
        terms |= {*words, *map(" ".join, zip(words, words[1:]))}
    return sorted(terms)


def with_terms(rows: DataFrame) -> DataFrame:
    """Add the ``words`` of ``text``, and as ``terms`` the distinct ones, and pairs, that notices have too."""
    known = notice_terms()
    return rows.withColumn("words", plain_words(F.col("text"))).withColumn("terms", F.array_sort(F.array_distinct(
        F.filter(F.concat("words", runs(F.col("words"), 2)), lambda term: term.isin(known)))))


def with_features(rows: DataFrame) -> DataFrame:
    counted = CountVectorizerModel.from_vocabulary(notice_terms(), inputCol="terms", outputCol="features")
    return counted.transform(rows).drop("terms")


def fit_licences(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability that its predictions need.

    All paragraphs without licence wording stand for the class of other text.  At most
    ``FALSE_ALARMS`` of them would reach that probability, unless it were above 0.95.
    """
    own = paragraphs(docs).where(~F.lower("text").rlike(r"licen[sc]e|copyright|public domain|rights reserved"))
    other = stored(with_terms(own).groupBy("terms").agg(F.count("*").alias("n")), "other-paragraphs")
    total = other.agg(F.sum("n")).first()[0]
    label = float(len(NOTICES))
    parts = with_terms(docs.sparkSession.createDataFrame(
        [*notice_parts(), (label, "this is a text")], "label double, text string").coalesce(1))
    rows = parts.select("label", "terms", F.lit(1.0).alias("weight")).unionByName(other.select(
        F.lit(label).alias("label"), "terms", (F.col("n") * (OTHER_WEIGHT / (total or 1))).alias("weight")))
    model = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial", weightCol="weight").fit(with_features(rows))
    # Rounded, the probabilities have few distinct values, whatever the size of the corpus.
    wrong = F.round(1 - vector_to_array("probability")[len(NOTICES)], 4)
    least = model.transform(with_features(other)).agg(F.percentile(wrong, 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    return model, max(MIN_PROBABILITY, min(least or 0.0, 0.95))


def find_licences(docs: DataFrame, model: LogisticRegressionModel, least: float,
                  min_shared: float = MIN_SHARED) -> DataFrame:
    """``doc_id, paragraph, family, probability, shared`` for each paragraph that states a licence.

    ``shared`` is the part of the paragraph's word triples, or of a notice's if those are fewer,
    that the closest notice has too; it is 1 for a paragraph that is a title or an SPDX tag.  NULL and empty texts state none; repeated rows give repeated
    results; only ``doc_id`` and ``text`` are read.
    """
    scored = model.transform(with_features(with_terms(paragraphs(docs)))).where(F.col("prediction") < len(NOTICES))
    scored = scored.withColumn("probability", 1 - vector_to_array("probability")[len(NOTICES)]).where(
        F.col("probability") >= least)
    notices = docs.sparkSession.createDataFrame(
        [(float(i), text, titles_of(family)) for i, family in enumerate(NOTICES) for text in NOTICES[family]],
        "prediction double, notice string, titles array<string>")
    notices = notices.select("prediction", runs(plain_words(F.col("notice")), 3).alias("wording"), F.transform(
        "titles", lambda title: F.concat_ws(" ", plain_words(title))).alias("titles"))
    families = F.array(*(F.lit(f) for f in NOTICES))
    own = runs(F.col("words"), 3)
    shared = F.size(F.array_intersect("own", "wording")) / F.greatest(F.least(F.size("own"), F.size("wording")), F.lit(1))
    shared = F.when(F.array_contains("titles", F.concat_ws(" ", "words")), 1.0).otherwise(shared)
    return scored.withColumn("own", own).join(F.broadcast(notices), "prediction").groupBy(
        "doc_id", "paragraph", "prediction", "probability").agg(F.max(shared).alias("shared")).where(
        F.col("shared") >= min_shared).select(
        "doc_id", "paragraph", families[F.col("prediction").cast("int")].alias("family"), "probability", "shared")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families stated in each document, an empty list where there is none."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model, least = fit_licences(docs)
    found = find_licences(docs, model, least).groupBy(F.col("doc_id").alias("found_in")).agg(
        F.sort_array(F.collect_set("family")).alias("families"), F.sort_array(F.collect_set("paragraph")).alias("paragraphs"))
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("found_in"), "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("paragraphs", F.array().cast("array<int>")).alias("paragraphs"))
