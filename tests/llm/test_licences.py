from basketry.llm.licences import SENTENCES, find_licences


def test_notices_texts_and_lookalikes(spark):
    wrapped = SENTENCES["mit-grant"].replace(" to ", "\n to ") + "\n\n " + SENTENCES["mit-condition"].upper()
    bsd = "\n".join(["* " + SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary", "names")])
    cases = [
        (None, []),
        ("", []),
        ("Some words |\nReleased under the MIT License.\nMore words", ["MIT"]),
        ("It is not released under the MIT License.", []),
        (wrapped, ["MIT"]),
        (bsd, ["BSD-2-Clause", "BSD-3-Clause"]),
        (SENTENCES["mit-condition"] + " " + SENTENCES["mit-grant"], []),
        ("Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        ("x. " * 100000 + "Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ]
    frame = spark.createDataFrame([(i, t, "", 0) for i, (t, _) in enumerate(cases)] + [(2, cases[2][0], "", 0)], "doc_id long, text string, name string, row int")
    got = find_licences(frame).collect()
    assert sorted((r["id"], r["licences"]) for r in got) == sorted([(i, found) for i, (_, found) in enumerate(cases)] + [(2, ["MIT"])])
    assert find_licences(frame.limit(0)).count() == 0


def test_source_headers_and_other_licences(spark):
    header = [
        "Copyright 2020 Jane Doe",  # made up for the test
        "",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "you may not use this file except in compliance with the License.",
    ]
    gnu = (
        "This {0} is free software{1} you can redistribute it and/or modify\nit under the terms of the GNU {2}General Public"
        "\nLicense as published by the Free Software Foundation{3} either\nversion {4} of the License, or (at your option) any later version."
    )
    cases = [
        *(("\n".join(f"{mark} {line}".rstrip() for line in header), ["Apache-2.0"]) for mark in ("#", "//", " *", "--", ";;")),
        ("/*\n * " + "\n * ".join(header) + "\n */", ["Apache-2.0"]),
        (gnu.format("program", ";", "", ";", "2"), ["GPL-2.0-or-later"]),
        (gnu.format("program", ":", "", ",", "3"), ["GPL-3.0-or-later"]),
        (gnu.format("library", ";", "Lesser ", ";", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("program", ":", "Affero ", ",", "3"), ["AGPL-3.0-or-later"]),
        ("  GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0-only"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        (SENTENCES["isc-grant"], ["ISC"]),
        (SENTENCES["unlicense"], ["Unlicense"]),
        (SENTENCES["apache-text"], ["Apache-2.0"]),
    ]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r["id"]: r["licences"] for r in find_licences(frame).collect()} == {i: found for i, (_, found) in enumerate(cases)}
