"""Recognise licences by their sentences.

A text is cut into sentences, which are compared in a normal form (lower-case letters
and digits, single spaces) with the known sentences of licences.  What is left of a text
is a short sequence of sentence names; a licence is found where one of its rules
occurs in it, in order and without another known sentence in between.  Comment marks
at the start of lines don't count, so headers of source files are found as well.

The full text of a GNU licence ends with a sample notice, so it shows the licence
both with and without later versions.

All steps are DataFrame operations.  A null or empty text has no licence.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import numbered
from basketry.session import staged

#: Known sentences of licence notices and texts, by name.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-terms": "you may not use this file except in compliance with the License.",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation the'
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
    " persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial"
    " portions of the Software.",
    "gpl-free": "This program is free software:",
    "by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "by-notice": "Licensed under CC BY 4.0.",
    "by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission.",
    "apache-text": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1'
    " through 9 of this document.",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl2-text": "Mozilla Public License Version 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-old-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Licences by SPDX identifier, each with the sentence sequences that show it.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-terms"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("CC-BY-NC-4.0", ["by-nc-notice"]),
    ("CC-BY-4.0", ["by-notice"]),
    ("CC-BY-SA-4.0", ["by-sa-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("Apache-2.0", ["apache-text"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MPL-2.0", ["mpl2-text"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-old-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
]

#: GNU licences: short name, SPDX identifier without its ending, title, version, and date of the full text.
GNU = [
    ("gpl2", "GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("gpl3", "GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("lgpl21", "LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("lgpl3", "LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("agpl3", "AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
for _name, _licence, _title, _version, _date in GNU:
    _terms = f"you can redistribute it and/or modify it under the terms of the {_title}"
    _publisher = "as published by the Free Software Foundation"
    _family = _name.rstrip("0123456789")
    SENTENCES |= {
        f"{_name}-text": f"{_title} Version {_version}, {_date}",
        f"{_name}-or-later": f"{_terms} {_publisher}, either version {_version} of the License, or (at your option) any later version.",
        f"{_name}-only": f"{_terms} version {_version} {_publisher}.",
        f"{_name}-only-after": f"{_terms} {_publisher}, version {_version} of the License.",
        f"{_name}-notice": f"This work is licensed under the {_title}, version {_version}.",
        # With a semicolon after the publisher, the version is a sentence of its own.
        f"{_family}-terms": f"{_terms} {_publisher};",
        f"gnu-{_version}-or-later": f"either version {_version} of the License, or (at your option) any later version.",
        f"gnu-{_version}-only": f"version {_version} of the License.",
    }
    RULES += [(f"{_licence}-only", [f"{_name}-{_end}"]) for _end in ("text", "only", "only-after", "notice")]
    RULES += [(f"{_licence}-only", [f"{_family}-terms", f"gnu-{_version}-only"])]
    RULES += [(f"{_licence}-or-later", _names) for _names in ([f"{_name}-or-later"], [f"{_family}-terms", f"gnu-{_version}-or-later"])]

#: Words with a capital inside known sentences; a line that starts with one may go on with a sentence.
_INNER = sorted({word for text in SENTENCES.values() for word in re.findall(r"(?<=\s)\W*([A-Z][a-z]+)", text)})
#: What stands before the text of a comment line or a quoted one.
COMMENT_MARK = r"(?m)^[ \t#*;%/|>]+|^[ \t]*(?:--+|<!--+)[ \t]*"

#: A sentence ends with a stop before white space, at an empty line, or before a line that starts like a sentence.
BOUNDARY = rf"(?<=[.;:!?])\s+|\n\s*\n|\n\s*(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(_INNER)})\b)"


def normalised(sentence):
    """Lower-case words of a sentence without list marks such as ``1.`` or ``*``."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(spark: SparkSession) -> DataFrame:
    table = spark.createDataFrame(list(SENTENCES.items()), "name string, text string")
    return table.select("name", normalised("text").alias("sentence"))


def find_licences(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, id, sentences, licences`` for each document.

    ``sentences`` names the known sentences in their order, ``licences`` has the
    identifiers found, sorted.  A rule that is part of a longer one found with it
    still counts.
    """
    rows = numbered(documents, id=doc_id, text=text)
    found = (
        rows.select("row", F.posexplode(F.split(F.regexp_replace("text", COMMENT_MARK, ""), BOUNDARY)).alias("place", "part"))
        .select("row", "place", normalised("part").alias("sentence"))
        .join(F.broadcast(known_sentences(documents.sparkSession)), "sentence")  # as long as SENTENCES
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "name")))["name"].alias("sentences"))
    )
    sequence = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    shown = [F.when(F.contains(sequence, F.lit(f",{','.join(names)},")), F.lit(licence)) for licence, names in RULES]
    found = found.withColumn("licences", F.sort_array(F.array_distinct(F.array_compact(F.array(*shown)))))
    none = F.expr("cast(array() as array<string>)")
    return (
        rows.select("row", "id")
        .join(staged(found, "licences"), "row", "left")
        .withColumns({name: F.coalesce(name, none) for name in ("sentences", "licences")})
    )
