"""The licence classifier on statements and texts made up for the test."""

import random

from wattlake.llm.licences import TEMPLATES, fit_licences, scan_licences


def plain_lines(n, seed):
    rng = random.Random(seed)
    words = "the under this work of version copy may public terms la miros unte rosla to any person form".split()
    return [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(n)]


def test_held_out_lines():
    model = fit_licences(plain_lines(400, 1))
    assert not any(model.find(line) for line in plain_lines(2000, 2))
    for family, statements in TEMPLATES.items():
        for statement in statements:
            for text in (statement, f"la miros {statement} unte rosla", statement.upper()):
                assert [f["family"] for f in model.find(text)] == [family], text


def test_versions_are_told_apart():
    model = fit_licences(plain_lines(400, 1))
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    for kind, version, family in (("", "3", "GPL-3.0"), ("", "2", "GPL-2.0"), ("", "1", None), ("Lesser ", "2.1", "LGPL-2.1"),
                                  ("Lesser ", "3", "LGPL-3.0"), ("Affero ", "3", "AGPL-3.0")):
        assert [f["family"] for f in model.find(gnu.format(kind, version))] == [family] * bool(family), (kind, version)
    assert not model.find("Licensed under CC BY 2.5.")


GPL_HEADER = """\
{0}This program is free software: you can redistribute it and/or modify
{0}it under the terms of the GNU {1}General Public License as published by
{0}the Free Software Foundation, either version {2} of the License, or
{0}(at your option) any later version."""
BSD_CLAUSE = """\
{0}Redistribution and use in source and binary forms, with or without
{0}modification, are permitted provided that the following conditions are met:"""
APACHE_HEADER = """\
{0}Licensed under the Apache License, Version 2.0 (the "License");
{0}you may not use this file except in compliance with the License."""


def families(model, text):
    return [f["family"] for f in model.find(text)]


def test_published_notices():
    model = fit_licences(plain_lines(400, 1))
    for mark in ("", "# ", " * ", "// ", "dnl ", "<!-- "):
        for notice, family in ((GPL_HEADER.format(mark, "", "3"), "GPL-3.0"), (GPL_HEADER.format(mark, "", "2"), "GPL-2.0"),
                               (GPL_HEADER.format(mark, "Lesser ", "2.1"), "LGPL-2.1"), (BSD_CLAUSE.format(mark), "BSD"),
                               (APACHE_HEADER.format(mark), "Apache-2.0")):
            assert families(model, notice) == [family], notice
            found = model.find("la miros\n\n" + notice + "\n\nunte rosla")
            assert [(f["line"], f["family"]) for f in found] == [(2, family)], notice
    # A blank line ends a paragraph.
    assert not model.find(BSD_CLAUSE.format("").replace("without\n", "without\n\n"))


def test_short_forms():
    model = fit_licences(plain_lines(400, 1))
    for text, family in (("MIT License", "MIT"), ("The MIT License (MIT)", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"),
                         ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"), ("license: Apache-2.0", "Apache-2.0"),
                         ("# SPDX-License-Identifier: BSD-3-Clause", "BSD"), ("Apache License\nVersion 2.0, January 2004", "Apache-2.0"),
                         ("MIT License\nCopyright 2020 la miros", "MIT"),
                         ("Copyright (c) 2020 la miros, all rights reserved", "All rights reserved")):
        assert families(model, text) == [family], text
    assert families(model, "SPDX-License-Identifier: (MIT OR Apache-2.0)") == ["MIT", "Apache-2.0"]
    assert families(model, "Released under the MIT License. All rights reserved.") == ["MIT", "All rights reserved"]
    for text in ("We keep all rights reserved for members.", "The school MIT may license the work.", "A driving license is needed."):
        assert not model.find(text), text


def test_long_texts():
    """Statements are found anywhere in a line without punctuation, and each once."""
    model = fit_licences(plain_lines(400, 1))
    filler = ["la", "miros", "unte", "rosla"] * 50
    statement = TEMPLATES["GPL-3.0"][1]
    for at in range(0, 200, 7):
        text = " ".join([*filler[:at], statement, *filler[at:]])
        assert families(model, text) == ["GPL-3.0"], at
        assert families(model, text.replace(" ", "\n")) == ["GPL-3.0"], at
    assert families(model, "la miros " * 200_000 + "\nMIT License") == ["MIT"]


def test_tables(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a\nReleased under the MIT License.\nall rights reserved", 0), (None, "x", 0)]
    rows += [(10 + i, line, 0) for i, line in enumerate(plain_lines(100, 3))]
    docs = spark.createDataFrame(rows + rows[2:3], "doc_id long, text string, licences int")
    got = [(r.doc_id, [(f.line, f.family) for f in r.licences]) for r in scan_licences(docs).collect()]
    assert len(got) == 105 and [g for g in got if g[1]] == [(3, [(1, "MIT"), (2, "All rights reserved")])] * 2
    assert scan_licences(docs.limit(0)).count() == 0
