"""Licences in full, wrapped texts; the holders and projects are invented."""

import time

from reachcast.llm.license_scan import scan_licenses

MIT = """MIT License

Copyright (c) 2020 Example Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """This {what} is free software: you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
TEXTS = {
    MIT: ["MIT"], BSD_2: ["BSD-2-Clause"], BSD_3: ["BSD-3-Clause"], ISC: ["ISC"],
    BSD_3 + BSD_2: ["BSD-2-Clause", "BSD-3-Clause"],
    "".join(f" * {line}\r\n" for line in MIT.splitlines()): ["MIT"],
    GPL.format(what="program", kind="", version="3"): ["GPL-3.0"],
    GPL.format(what="program", kind="", version="2"): ["GPL-2.0"],
    GPL.format(what="library", kind="Lesser ", version="2.1"): ["LGPL-2.1"],
    GPL.format(what="program", kind="Affero ", version="3"): ["AGPL-3.0"],
    "This project is licensed under the MIT License.": ["MIT"],
    "# Licensed under the Apache License, Version 2.0 (the\n# \"License\");": ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public\n"
    "License, v. 2.0.": ["MPL-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0":
        ["CC-BY-SA-3.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "She was licensed to drive under the general rules.": [],
}


def test_full_and_wrapped_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert got == dict(enumerate(TEXTS.values()))


def test_very_many_notices(spark):
    """A file of notices takes one pass; rules hold for each notice by itself."""
    clause = ("Redistributions of source code must retain the above copyright notice, this list of "
              "conditions and the following disclaimer. Redistributions in binary form must reproduce the "
              "above copyright notice, this list of conditions and the following disclaimer in the "
              "documentation and/or other materials provided with the distribution. ")
    two = ("Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met: " + clause)
    three = two + "Its name may not be used to endorse or promote products derived from this software. "
    docs = spark.createDataFrame([(1, two * 2000), (2, three * 2000), (3, three * 3 + two)],
                                 "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert got == {1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause", "BSD-3-Clause"]}
    assert time.monotonic() - start < 60
