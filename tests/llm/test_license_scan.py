import random
import textwrap

from shoal.llm import license_scan as lic


def test_rules(spark):
    s = lic.SENTENCES
    texts = {
        1: ("Some prose here.\nReleased under the MIT License.\nMore prose", ["MIT"]),
        2: (f"# Licence\n{s['mit-grant']}:\n\n{s['mit-notice']}.\n\n{s['mit-warranty'].replace('OR ', 'OR' + chr(10))}.", ["MIT"]),
        3: (f"{s['mit-notice']}. {s['mit-grant']}: {s['mit-warranty']}.", []),  # the sentences, but not in order
        4: (f"{s['bsd-grant']}:\n1. {s['bsd-source']}.\n2. {s['bsd-binary']}.\n3. {s['bsd-names']}.", ["BSD-3-Clause"]),
        5: (f"{s['bsd-grant']}:\n* {s['bsd-source']}.\n* {s['bsd-binary']}.", ["BSD-2-Clause"]),
        6: ("LICENSED UNDER CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        7: (f"{s['gpl-free']}: {s['gpl3-terms']}.", ["GPL-3.0-or-later"]),
        8: ("The licence was granted with permission.", None), 9: (None, None), 10: ("", None),
        11: ("Released under the MIT License. " * 3000, ["MIT"]),
    }
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _) in texts.items()], "doc_id long, text string, licenses string")
    got = {r.doc_id: r.licenses for r in lic.scan_licenses(docs).collect()}
    assert got == {k: names for k, (_, names) in texts.items() if names is not None}
    assert lic.scan_licenses(docs.limit(0)).count() == 0


def test_notices_in_comment_blocks(spark):
    s = lic.SENTENCES
    gpl2 = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    whole = {
        "GPL-2.0-or-later": gpl2,
        "LGPL-2.1-or-later": gpl2.replace("General", "Lesser General").replace("version 2 ", "version 2.1 "),
        "AGPL-3.0-or-later": gpl2.replace("General", "Affero General").replace("; either version 2", ", either version 3"),
        "MIT": f"{s['mit-grant']}: {s['mit-notice']}. {s['mit-warranty']}.", "ISC": s["isc-grant"] + ".",
        "BSD-3-Clause": f"{s['bsd-grant']}: 1. {s['bsd-source']}. 2. {s['bsd-binary']}. 3. {s['bsd-names']}.",
        "MPL-2.0": s["mpl2-terms"] + ".", "Unlicense": s["unlicense"] + ".",
    }
    cases = [(name, mark + f"\n{mark}".join(textwrap.wrap(text, width)) + "\ncode()")
             for name, text in whole.items() for mark in ("", " * ", "# ", "// ", "-- ", "dnl ") for width in (40, 72)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in lic.scan_licenses(docs).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(cases)}


def test_tags_and_whole_licences(spark):
    s = lic.SENTENCES
    texts = {
        1: ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        2: ("/* spdx-license-identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */",
            ["Apache-2.0", "GPL-2.0-only", "MIT"]),
        3: ("# SPDX-License-Identifier: NOASSERTION\n# SPDX-License-Identifier:", []),
        5: ("                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\n"
            "   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", ["Apache-2.0"]),
        6: ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n (its terms)\n\n"
            f"    {s['gpl-free']}: {s['gpl3-terms']}.", ["GPL-3.0"]),
        7: ("SPDX-License-Identifier: ISC\nReleased under the MIT License. SPDX-License-Identifier: MIT", ["ISC", "MIT"]),
    }
    docs = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in lic.scan_licenses(docs).collect()} == {k: names for k, (_, names) in texts.items()}


def test_own_sentences_need_no_usual_word(spark):
    docs = spark.createDataFrame([(1, "You may do\nas you please!"), (2, "Something else")], "doc_id long, text string")
    got = lic.scan_licenses(docs, {"free": "You may do as you please"}, (("Own", ("free",)),)).collect()
    assert [(r.doc_id, r.licenses, r.sentence_ids) for r in got] == [(1, ["Own"], ["free"])]


def plain_scan(text):
    """Licences of a text by sentences and rules alone, found one by one in plain Python."""
    words = " " + " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split()) + " "
    known = {" " + " ".join("".join(c if c.isalnum() else " " for c in s.lower()).split()) + " ": k for k, s in lic.SENTENCES.items()}
    found, at = [], 0
    while at < len(words):
        here = max((s for s in known if words.startswith(s, at)), key=len, default=None)
        found += [known[here]] if here else []
        at += len(here) - 1 if here else 1
    names = set()
    for name, sequence in lic.RULES:
        k = 0
        while k <= len(found) - len(sequence):
            if tuple(found[k:k + len(sequence)]) == sequence:
                names.add(name)
                found[k:k + len(sequence)] = [None]
            k += 1
    return sorted(names), bool(found)


def test_equals_a_plain_scan(spark):
    rng = random.Random(9)
    parts = [s for k, s in lic.SENTENCES.items() if k != "spdx-tag"]
    runs = [". ".join(lic.SENTENCES[k] for k in sequence) for _, sequence in lic.RULES]
    texts = [" and, ".join(rng.choice([rng.choice(parts), rng.choice(runs), "Some prose"]) for _ in range(rng.randint(1, 9))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in lic.scan_licenses(docs).collect()}
    assert got == {i: names for i, t in enumerate(texts) for names, any_found in [plain_scan(t)] if any_found}
