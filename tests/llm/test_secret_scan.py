import base64
import hashlib
import json
import re

from shoal.llm import secret_scan as s

# Every credential below is made up for these tests; none opens anything.


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


KEY = der(0x30, der(2, b"\0"), *(der(2, bytes([1, 7]) * 40) for _ in range(8)))
CERTIFICATE_LIKE = der(0x30, der(0x30, der(2, b"\1" * 90)), der(3, b"\0" * 90))


def token(header):
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    return f"{part(header)}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"


def slow_base(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))


def test_structure_confirms_candidates():
    assert s.is_private_key(KEY) and not s.is_private_key(KEY[:-1]) and not s.is_private_key(CERTIFICATE_LIKE)
    assert not s.is_private_key(b"") and not s.is_private_key(b"\x30\x03\x02\x01")
    assert s.is_signed_token(token({"alg": "HS256"})) and not s.is_signed_token(token({"typ": "x"}))
    assert not s.is_signed_token("eyJhbGciOiJ9.a.b")
    key, other = base64.b64encode(KEY).decode(), base64.b64encode(CERTIFICATE_LIKE).decode()
    lines = "\n".join(key[i:i + 64] for i in range(0, len(key), 64))
    armour = f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----"
    kinds = lambda t: [k for _, _, k in s.find_secrets(t)]
    assert kinds(f"x {key} y") == ["private_key"] and kinds(f"x {other} y") == []
    assert s.find_secrets("é " + armour) == [(2, 2 + len(armour), "private_key")]
    assert kinds(KEY.hex()) == ["hex", "private_key"]
    assert kinds("see " + token({"alg": "none"})) == ["signed_token"]


def test_query_columns(spark, tmp_path):
    texts = [None, "", "token=token:abcdefghij", "𝄞 Api_Key : 'abcd1234' AKIA" + "Q" * 12, "PASSWORD=short", "AKIAshort",
             "secret=" + "a1" * 20, "ſecret=abcdefgh toKen=abcdefghi", "a" * 31 + " " + "b" * 32, "x" * 200_000 + "passwd=12345678"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in s.secret_scan(spark, str(tmp_path)).collect():
        expected = slow_base(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[row.doc_id]
        assert row.spans == expected
        assert [row.n_assign, row.n_access, row.n_hex] == [expected.count(k) for k in s.BASE_KINDS]


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "a token=abcdefgh12 b", "x", 20), (2, None, None, None), (3, "clean", "y", 5)],
                                 "doc_id long, text string, spans string, n_chars long")
    assert [tuple(r) for r in s.mask_secrets(docs).orderBy("doc_id").collect()] == [
        (1, "a <secret> b", "x", 12), (2, None, None, None), (3, "clean", "y", 5)]
    assert s.mask_secrets(docs.limit(0)).count() == 0


def test_short_and_wrapped_keys():
    # made-up numbers in the structure of a P-256, an Ed25519 and an RSA key
    p256 = der(0x30, der(2, b"\1"), der(4, b"\7" * 32), der(0xA0, der(6, b"\x2a\x86\x48\xce\x3d\3\1\7")), der(0xA1, der(3, b"\0\4" + b"\5" * 64)))
    ed25519 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, b"\5" * 32)))
    assert (len(p256), len(ed25519)) == (121, 48)
    for key in (p256, ed25519, KEY):
        for text in (base64.b64encode(key).decode(), key.hex().upper(), key.hex()):
            for width in (len(text), 64, 40):
                wrapped = "\n  ".join(text[i:i + width] for i in range(0, len(text), width))
                found = [x for x in s.find_secrets(f"MAIN\n{wrapped}\nNext line") if x[2] == "private_key"]
                assert found == [(5, 5 + len(wrapped), "private_key")], (len(key), width, text[:9])
    assert s.encoded_keys(base64.b64encode(CERTIFICATE_LIKE).decode() + " MIT MINE 3045 " + p256.hex()[:-2]) == []


def test_forms_of_armour():
    """Keys and their wrappings are made up; the numbers in them mean nothing."""
    encrypted = der(0x30, der(0x30, der(6, b"\x2a\x86\x48"), der(0x30, der(4, b"\3" * 8))), der(4, b"\7" * 128))
    wrap = lambda data: "\n".join(x for x in re.findall(".{1,64}", base64.b64encode(data).decode()))
    armour = lambda name, body: f"-----BEGIN {name}PRIVATE KEY-----\n{body}\n-----END {name}PRIVATE KEY-----"
    plain = armour("", wrap(KEY))
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0011\n\n"
    forms = [plain, plain.replace("\n", "\r\n"), plain.replace("\n", "\\n"), plain.replace("\n", "\n# "), plain.replace("\n", "\n    // "),
             armour("ENCRYPTED ", wrap(encrypted)), armour("RSA ", headers + wrap(b"\5" * 160))]
    for before, form in zip(["", "", '{"private_key": "', "# ", "    // ", "", "x = 1\n"], forms, strict=True):
        found = [x for x in s.find_secrets(before + form + " end") if x[2] == "private_key"]
        assert found == [(len(before), len(before) + len(form), "private_key")], form[:80]
    for wrong in (armour("", wrap(encrypted)), armour("", wrap(CERTIFICATE_LIKE)), armour("RSA ", headers + wrap(b"\5" * 161)),
                  armour("", "your key here"), plain[:-9], armour("ENCRYPTED ", wrap(encrypted[:-1]))):
        assert not [x for x in s.find_secrets(wrong) if x[2] == "private_key" and x[0] == 0], wrong[:80]


def test_nested_lengths_have_to_fit():
    inner = der(0x30, der(6, b"\x2b\x65\x70"))
    key = der(0x30, der(2, b"\0"), inner, der(4, der(4, b"\5" * 32)))
    assert s.is_private_key(key)
    assert not s.is_private_key(key.replace(inner, inner[:3] + b"\x09" + inner[4:]))
    deep = b""
    for _ in range(3000):
        deep = der(0x30, deep)
    assert not s.is_private_key(deep)
