"""Known licence texts and notices, recognised by the digest of their canonical form.

Texts that differ in case, punctuation, white space, copyright lines or equivalent spellings have one canonical
form. Whole documents, and each of their lines, are looked up by digest in a table of known texts.
"""

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common notices, and lines of the standard file headers that name their licence, as published.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)
#: Titles that licences are also published under, besides the first line of the stored text.
TITLES = {
    "MIT": ("The MIT License", "The MIT License (MIT)"),
    "ISC": ("The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
}
#: The file header that a licence's text recommends.
HEADER = re.compile(r"(?:Licensed under the Apache License|This (?:program|library) is free software|This Source Code Form is subject)"
                    r".*?(?:limitations under the License\.|either version [\d.]+ of the License, or\s+\(at your option\) any later version\.|MPL/2\.0/\.)", re.S)


def published_forms(licence: str, text: str) -> set[str]:
    """The ways in which a licence text, stored with its title in the first line, is published.

    With and without title, "All rights reserved" (BSD), item numbers (BSD), the appendix after the terms and the
    introduction before them; with web addresses of either scheme; and the file header that the text recommends.
    """
    title, body = text.strip().split("\n", 1)
    titles = {"", title, *TITLES.get(licence, ())}
    terms, end, _ = body.partition("END OF TERMS AND CONDITIONS")
    bodies = {body, terms, terms + end}
    if licence.startswith("BSD-"):
        bodies.add(re.sub(r"(?m)^\s*\d\. ", "", body))
        bodies |= {"All rights reserved.\n" + one for one in bodies}
    forms = {f"{one}\n{other}" for one in titles for other in bodies}
    forms.add(max(re.split(r"(?m)^={60,}$", text), key=len))
    forms.update(HEADER.findall(text))
    return {form.replace(old, new) for form in forms for old, new in (("", ""), ("https://", "http://"), ("http://", "https://"))}


def known_texts() -> tuple[tuple[str, str], ...]:
    """(licence, text) of all notices, identifier lines and full texts."""
    files = [f for f in (resources.files("roadpulse.llm") / "licence_texts").iterdir() if f.name.endswith(".txt")]
    full = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files}
    names = sorted({*full, *(licence for licence, _ in NOTICES)})
    endings = lambda name: ("", "-only", "-or-later") if "GPL" in name else ("",)
    return (*NOTICES, *((name, f"SPDX-License-Identifier: {name}{end}") for name in names for end in endings(name)),
            *((name, form) for name in sorted(full) for form in sorted(published_forms(name, full[name]))))


KNOWN = known_texts()


#: White space and punctuation of ASCII, Latin-1 and the general blocks; line ends stay.
MARKS = r"[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F\u3000-\u303F]+"
SPELLINGS = {"licence": "license", "organis": "organiz", "authoris": "authoriz", "recognis": "recogniz"}


def canonical_lines(text: Column) -> Column:
    """The text in lower case, its words single-spaced, without copyright lines; line ends stay."""
    plain = F.lower(text)
    owned = F.contains(plain, F.lit("copyright")) | F.contains(plain, F.lit("(c)")) | F.contains(plain, F.lit("\u00a9"))
    plain = F.when(owned, F.regexp_replace(plain, r"(?m)^[^\p{L}\n]*(?:copyright *(?:\(c\)|\u00a9|[\[<{])|(?:copyright|\(c\)|\u00a9)[^\n]*\d{4})[^\n]*$", "")).otherwise(plain)
    for one, other in SPELLINGS.items():
        plain = F.replace(plain, F.lit(one), F.lit(other))
    return F.regexp_replace(plain, MARKS, " ")


def one_line(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def known_licences(spark: SparkSession, texts=KNOWN) -> DataFrame:
    """(licence, digest, canonical) of texts held in memory, which bounds what is sent to the tasks."""
    return F.broadcast(spark.createDataFrame(list(texts), "licence string, text string")
            .select("licence", F.xxhash64(one_line(canonical_lines(F.col("text")))).alias("digest"),
                    one_line(canonical_lines(F.col("text"))).alias("canonical")).dropDuplicates(["canonical"]))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row for every known licence text found: (doc_id, line, licence).

    ``line`` is null where the whole document is the licence, else the number of the line, from 1. A document
    of one line counts as a whole. Null and empty texts match nothing. Repeated rows are reported each.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    parts = F.split("lines", "\n")
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), one_line(F.col("lines")).alias("canonical")))
    single = F.transform(parts, lambda part, i: F.struct((i + 1).alias("line"), F.trim(part).alias("canonical")))
    units = (lines.select("doc_id", F.explode(F.when(F.size(parts) > 1, F.concat(whole, single)).otherwise(whole)).alias("unit"))
             .select("doc_id", "unit.line", F.col("unit.canonical").alias("canonical"), F.xxhash64("unit.canonical").alias("digest"))
             .where(F.col("canonical") != ""))
    return units.join(known, ["digest", "canonical"]).select("doc_id", "line", "licence")
