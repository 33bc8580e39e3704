from tabsmith.llm.licenses import HEADERS, NOTICES, TEXTS, Templates, find_licenses, known_notices


def test_notices_are_told_apart_and_prose_is_left_alone(spark):
    # Texts made up for this test.
    rows = [(i, f"Some prose first.\n{notice}\nmore prose") for i, notice in enumerate(NOTICES.values())]
    rows += [
        (100, "  released under the MIT license"),
        (101, "A driving licence is needed. All rights reserved by the moon."),
        (102, None),
        (103, ""),
        (104, "# Licensed under the Apache License, Version 2.0. # see below"),
        (105, "the license was released\nunder the MIT"),
        (106, "Released under the MIT License.\n" * 2),
    ]
    got = sorted((r.doc_id, r.license, r.start) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    expected = [(i, name, 18) for i, name in enumerate(NOTICES)]
    assert got == [*expected, (100, "MIT", 0), (104, "Apache-2.0", 0), (106, "MIT", 0), (106, "MIT", 32)]


def test_notices_in_long_lines_are_found():
    # Prose made up for this test.
    prose = " ".join(f"word{i * i % 9973} licence" for i in range(3000))
    templates = Templates(known_notices(), 0.1)
    for name, notice in NOTICES.items():
        (found,) = templates.find(f"{prose} {notice} {prose}")
        assert (found[0], found[2], found[4]) == (len(prose) + 1, name, 0)


def test_wrapped_and_neighbouring_notices_and_full_texts():
    templates, known = Templates(known_notices(), 0.1), known_notices()
    names = lambda text: [f[2] for f in templates.find(text)]
    assert names("# Released under the\n# MIT License.") == ["MIT"]
    assert names(f"{NOTICES['MIT']} {NOTICES['Apache-2.0']} {NOTICES['MIT']}") == ["MIT", "Apache-2.0", "MIT"]
    assert {name: names(text.replace(" ", "\n * ")) for name, text in HEADERS.items()} == {name: [name] for name in HEADERS}
    for name in TEXTS:
        words = known[name][-1].split()
        del words[50::40]
        assert names(" ".join(words)) == [name]
