"""Licence notices as they stand in real files, wrapped and behind comment marks."""

from __future__ import annotations

import numpy as np

from panelcast.llm.licenses import sample_texts, scan_licenses

FILES = {
    "gpl": """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */""",
    "apache": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0""",
    "mit": """The MIT License (MIT)

Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files""",
    "bsd": """// Redistribution and use in source and binary
// forms, with or without modification, are permitted provided that
// the following conditions are met:""",
    "mpl": """-- This Source Code Form is subject to the terms of the Mozilla
-- Public License, v. 2.0. If a copy of the MPL was not distributed with""",
    "cc": "This work is licensed under a Creative\nCommons Attribution 4.0 International License.",
}
TITLES = {"GNU GENERAL PUBLIC LICENSE": "gpl", "The MIT License (MIT)": "mit", "All rights reserved.": "proprietary"}


def prose(seed: int, lines: int) -> str:
    random = np.random.default_rng(seed)
    words = "the a river house of in and people free license software terms right work under house use any day was is".split()
    return "\n".join(" ".join(random.choice(words, 12)) + "." for _ in range(lines))


def test_usual_headers_are_found_in_code_and_prose(spark):
    texts, want = [], {}
    for family, header in FILES.items():
        want[len(texts)] = (family, range(5, 6 + header.count("\n")))
        texts.append(f"{prose(len(texts), 5)}\n{header}\n{prose(99, 40)}")
    for title, family in TITLES.items():
        want[len(texts)] = (family, range(1))
        texts.append(f"{title}\n{prose(len(texts), 30)}")
    clean = [prose(i, 30) for i in range(200, 500)]
    rows = [*enumerate(texts), *enumerate(clean, 1000), (2000, None), (2001, ""), (2002, "\n\n#\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_licenses(docs).collect()
    assert {r["doc_id"] for r in found} == want.keys()
    for doc_id, (family, lines) in want.items():
        mine = [r for r in found if r["doc_id"] == doc_id]
        assert {r["family"] for r in mine} == {family}
        assert {r["paragraph"] for r in mine} <= set(lines)
    again = scan_licenses(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    assert sample_texts(docs, 50).count() == 50
