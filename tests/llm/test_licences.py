from importlib import resources

from roadpulse.llm import licences


def test_equivalent_texts_are_found(spark):
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and len(text) > 500)
    texts = [mit, "Copyright (c) 2020 A. Writer\n\n" + mit.upper().replace("\n", "  \n\n").replace("LICENSE", "LICENCE"), mit + " more",
             "text\nlicenced under the APACHE licence, version 2.0\nmore", None, "", "\n\n", "Released under the MIT License.", "w " * 100000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    got = {(r.doc_id, r.line, r.licence) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert got == {(0, None, "MIT"), (1, None, "MIT"), (3, 2, "Apache-2.0"), (7, None, "MIT")}
    assert licences.find_licences(docs.limit(0), licences.known_licences(spark)).count() == 0


def test_licence_files_and_headers_as_published(spark):
    stored = resources.files("roadpulse.llm") / "licence_texts"
    full = {f.name.removesuffix(".txt"): f.read_text() for f in stored.iterdir()}
    texts = {name: (name, text) for name, text in full.items()}
    texts |= {f"{name} untitled": (name, text.strip().split("\n", 1)[1]) for name, text in full.items()}
    for name in ("MIT", "ISC"):  # the owners are made up for the test
        title, body = full[name].split("\n", 1)
        texts[f"{name} file"] = (name, f"{title}\n\nCopyright (c) 2021 A. Writer\n{body}")
        texts[f"{name} without year"] = (name, f"The {title}\n\nCopyright (c) A. Writer and contributors\n{body}")
    texts["filled in"] = ("Apache-2.0", full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 A. Writer"))
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.\nimport os'
    docs = spark.createDataFrame([(key, text) for key, (_, text) in texts.items()] + [("header", header)], "doc_id string, text string")
    got = {(r.doc_id, r.line, r.licence) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert {(key, None, name) for key, (name, _) in texts.items()} == {row for row in got if row[1] is None}
    assert {row for row in got if row[0] == "header"} == {("header", 1, "Apache-2.0")}
