"""Plain-Python versions of the roster rules, row by row, for cross-checking.

They follow the written rules directly (loops and dicts, no Spark) and run
on the small test tables only.
"""

from __future__ import annotations

import re

STUDENT_DOMAIN = "@students.example.org"
STAFF_DOMAIN = "@example.org"


def present(v) -> bool:
    return v is not None and v != ""


def sk(v):
    """Sort key with nulls first, as Spark orders structs."""
    if isinstance(v, (tuple, list)):
        return tuple(sk(x) for x in v)
    return (0,) if v is None else (1, v)


def first_part(name, keep_dq=False):
    if name is None:
        return None
    s = name.strip()
    for ch in (" ", "'") + (() if keep_dq else ('"',)):
        s = s.replace(ch, "")
    return s


def surname_part(name, umlauts=True):
    if name is None:
        return None
    s = name.strip().replace("'", "")
    if umlauts:
        for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
            s = s.replace(a, b)
    if s.startswith(("van ", "Van ", "von ", "Von ")):
        return s.replace(" ", "")
    if s.startswith("Freiin von "):
        return "Von" + s[len("Freiin von ") :].replace(" ", "-")
    if any(p in s for p in (" zu ", " Zu ", " Nguyen", " nguyen")) or s.startswith(("de ", "De ")):
        return s.replace(" ", "")
    return s.replace(" ", "-")


def student_address(first, last, domain=STUDENT_DOMAIN):
    f, l = first_part(first), surname_part(last)
    if f is None or l is None:
        return None
    return f + "." + l + (domain or "")


def staff_address(first, last, email, domain=STAFF_DOMAIN, include_domain=True):
    e = email.strip() if email is not None else None
    if e is not None and e.endswith(domain):
        return e if include_domain else e.replace(domain, "")
    return student_address(first, last, domain if include_domain else None)


def e164(v):
    d = re.sub(r"[^0-9]", "", v)
    plus = v.strip().startswith("+")

    def nanp(ten):
        return len(ten) == 10 and ten[0] in "23456789" and ten[3] in "23456789"

    if not plus and (len(d) == 10 or (len(d) == 11 and d[0] == "1")) and nanp(d[-10:]):
        return "+1" + d[-10:]
    if plus and len(d) == 11 and d[0] == "1" and nanp(d[-10:]):
        return "+" + d
    if plus and d and d[0] != "1" and 8 <= len(d) <= 15:
        return "+" + d
    return None


RELATIONSHIP = {
    **dict.fromkeys(["Mother", "Father", "Stepmother", "Stepfather", "Parents"], "parent"),
    **dict.fromkeys(["Grandmother", "Grandfather", "Grandparents", "Aunt", "Uncle", "Sibling", "Relative"], "relative"),
    **dict.fromkeys(["Nanny", "DayCare Provider", "Helper"], "aide"),
    "Partner": "guardian",
}
GUARDIAN = {
    **dict.fromkeys(["Grandmother", "Grandfather", "Grandparents", "Aunt", "Uncle", "Sibling", "Relative"], "Relative"),
    **dict.fromkeys(["Close Friend", "Colleague", "Not Defined"], "Other"),
    "Nanny": "Aide",
}
PRIORITY = {
    "Parents": 1,
    "Mother": 2,
    "Father": 3,
    "Grandmother": 4,
    "Grandfather": 5,
    "Stepmother": 6,
    "Stepfather": 7,
    "Aunt": 8,
    "Uncle": 9,
    "Relative": 10,
}


def relationship_role(rel):
    r = rel.strip() if rel is not None else None
    if r is None or r == "":
        return "parent"
    return RELATIONSHIP.get(r, "other")


def guardian_role(rel):
    r = rel.strip() if rel is not None else None
    return GUARDIAN.get(r, "Parent")


def pick_last(rows: dict, key, order, value):
    """Keep `value` for `key` when (order, value) is the largest seen."""
    cand = (sk(order), sk(value))
    if key not in rows or cand > rows[key][0]:
        rows[key] = (cand, value)


def sds_users(contacts, families, students, employees):
    fam_pos = {(f["school_id"], f["ID"]): f["_pos"] for f in families}
    out: dict = {}
    for c in contacts:
        if not (present(c["Email"]) and present(c["FirstName"]) and present(c["LastName"])):
            continue
        raw = next((c[k] for k in ("CellPhone", "WorkPhone", "HomePhone") if present(c[k])), None)
        val = (
            c["Email"],
            c["LastName"].strip(),
            c["FirstName"].strip(),
            None,
            c["Email"],
            e164(raw) if raw is not None else None,
            None,
            None,
        )
        pick_last(out, (c["school_id"], c["ID"]), (1, fam_pos.get((c["school_id"], c["families_id"])), c["_pos"]), val)
    for s in students:
        d = s["details"]
        if d is None or d["Grade"] is None:
            continue
        a = student_address(d["FirstName"], d["LastName"])
        pick_last(out, (s["school_id"], s["ID"]), (2, None, s["_pos"]), (a, d["LastName"], d["FirstName"], a, a, None, None, s["ID"]))
    for e in employees:
        if e["Position"] in ("Teacher", "Substitute") and e["Active"] == 1 and e["Current"] == 1:
            t = staff_address(e["FirstName"], e["LastName"], e["Email1"])
            pick_last(out, (e["school_id"], e["ID"]), (3, None, e["_pos"]), (t, e["LastName"], e["FirstName"], t, t, None, None, e["ID"]))
    return [(k[0], k[1]) + v[1] for k, v in out.items()]


def contact_pairs(families, contacts, keep):
    by_family: dict = {}
    for c in contacts:
        if keep(c):
            by_family.setdefault(c["families_id"], []).append(c)
    for f in families:
        for sid in f["student_ids"]:
            for c in by_family.get(f["ID"], []):
                yield f, sid, c


def sds_relationships(families, contacts):
    out: dict = {}

    def keep(c):
        return present(c["Email"]) and present(c["FirstName"]) and present(c["LastName"])

    for f, sid, c in contact_pairs(families, contacts, keep):
        pick_last(out, (f["school_id"], sid, c["ID"]), (f["_pos"], c["_pos"]), (relationship_role(c["Relation"]),))
    return [k + v[1] for k, v in out.items()]


def clever_guardians(families, contacts):
    out: dict = {}

    def keep(c):
        return present(c["Email"]) and c["PrimaryParent"] == 1

    for f, sid, c in contact_pairs(families, contacts, keep):
        pick_last(out, (f["school_id"], sid, c["ID"]), (f["_pos"], c["_pos"]), (c["Email"], guardian_role(c["Relation"])))
    return sorted({(k[0], k[1]) + v[1] for k, v in out.items()}, key=sk)


def clever_users(contacts, families):
    fam_pos = {(f["school_id"], f["ID"]): f["_pos"] for f in families}
    out: dict = {}
    for c in contacts:
        if not (c["PrimaryParent"] == 1 and present(c["Email"]) and present(c["FirstName"]) and present(c["LastName"])):
            continue
        for field in ("WorkPhone", "HomePhone", "CellPhone"):
            if not present(c[field]):
                continue
            phone = c[field]
            for ch in "-() ":
                phone = phone.replace(ch, "")
            val = (c["Email"], c["FirstName"].strip(), c["LastName"].strip(), phone.strip(), c["ID"])
            pick_last(out, (c["school_id"], c["ID"], field), (fam_pos.get((c["school_id"], c["families_id"])), c["_pos"]), val)
    return sorted({(k[0],) + v[1] for k, v in out.items()}, key=sk)


def family_directory(families, contacts):
    def e(v):
        return "" if v is None else v

    chosen: dict = {}
    for f in families:
        pick_last(chosen, (f["school_id"], e(f["Code"])), (f["_pos"],), (f["ID"],))
    by_family: dict = {}
    for c in contacts:
        by_family.setdefault((c["school_id"], c["families_id"]), []).append(c)
    out = []
    for (school, code), (_, (fid,)) in chosen.items():
        ranked = []
        for c in by_family.get((school, fid), []):
            prio = 1 if c["PrimaryParent"] == 1 else PRIORITY.get(e(c["Relation"]), 100)
            email = e(c["Email"]).strip()
            ranked.append(
                ((prio, c["_pos"], c["ID"], e(c["LastName"]).strip(), e(c["FirstName"]).strip(), email), c)
            )
        ranked.sort(key=lambda x: x[0])
        emails = [k[5] for k, c in ranked if k[0] < 100 and "@" in k[5]]
        parents = [(k[4], k[3]) for k, c in ranked if c["PrimaryParent"] == 1]
        p1 = parents[0] if parents else (None, None)
        p2 = parents[1] if len(parents) > 1 else ("", "")
        out.append(
            (
                school,
                code,
                fid,
                p1[0],
                p1[1],
                p2[0],
                p2[1],
                emails[0] if emails else None,
                emails[1] if len(emails) > 1 else "",
                emails[2] if len(emails) > 2 else "",
            )
        )
    return out


def custom_fields(custom):
    out = []
    for name, default in (
        ("Allergies", ""),
        ("IEP or 504 in regular school", ""),
        ("Permission for Nikolaus", "None"),
        ("PhotoRelease", "N"),
    ):
        match = next((f for f in (custom or []) if f["Name"] == name), None)
        out.append(default if match is None else match["Value"])
    return out


def shift(code):
    if code is None:
        return None
    table = {"z": "a", "Z": "A", "9": "0", "-": "~"}
    return "".join(table.get(ch, chr(ord(ch) + 1)) for ch in code)


def primary_parents(contacts):
    """Per (school, family): primary parents in _pos order with the fixed tie-break."""
    by_family: dict = {}
    for c in contacts:
        if c["PrimaryParent"] == 1:
            by_family.setdefault((c["school_id"], c["families_id"]), []).append(c)
    for rows in by_family.values():
        rows.sort(key=lambda c: tuple((v is None, v or "") if isinstance(v, str) or v is None else (False, v)
                                      for v in (c["_pos"], c["ID"], c["LastName"], c["FirstName"], c["Email"])))
    return by_family


def registration_report(students, student_classes, classes, employees, families, contacts):
    cls = {(c["school_id"], c["ID"]): c for c in classes if c["details"] is not None}
    emp = {(e["school_id"], e["ID"]): e for e in employees}
    fam = {(f["school_id"], f["ID"]): f for f in families}
    stu = {(s["school_id"], s["ID"]): s for s in students}
    parents = primary_parents(contacts)
    names: dict = {}
    for r in student_classes:
        pick_last(names, (r["school_id"], r["students_id"], r["ID"]), (r["_pos"], r["Name"]), (r["Name"],))
    out = []
    for (school, sid, cid), (_, (name,)) in names.items():
        s, k = stu.get((school, sid)), cls.get((school, cid))
        if s is None or k is None:
            continue
        e, f = emp.get((school, k["PrimaryStaffID"])), fam.get((school, s["FamilyID"]))
        if e is None or f is None:
            continue
        p = parents.get((school, f["ID"]), [])
        p1 = p[0] if p else None
        p2 = p[1] if len(p) > 1 else None
        p3 = p[2] if len(p) > 2 else None
        last, first = s["LastName"], s["FirstName"]
        if name is not None and "DSD I" in name:
            name = name.replace(" Jahr", "J")
        cls_name = name.replace("/", ".") if name is not None else None

        def cat(*parts):
            return None if any(x is None for x in parts) else "".join(parts)

        room = (k["details"]["Facility"] or {}).get("Name") if k["details"]["Facility"] else None
        out.append(
            (school, sid, cid, last, first, cat(last, ", ", first), *custom_fields(s["custom_fields"]), cls_name, room,
             e["LastName"], e["FirstName"], cat(e["LastName"], ", ", e["FirstName"]), student_address(first, last),
             f["Code"], s["StudentCode"], shift(s["StudentCode"]),
             p1["LastName"] if p1 else None, p1["FirstName"] if p1 else None,
             p2["LastName"] if p2 else None, p2["FirstName"] if p2 else None, f["Name"],
             last if p1 and p1["LastName"] != last else None, last if p2 and p2["LastName"] != last else None,
             p1["Email"] if p1 else None, p2["Email"] if p2 else None, p3["Email"] if p3 else None,
             f["Address"], cat(f["City"], ", ", f["State"], " ", f["ZIP"]))
        )
    return out


def title_words(x):
    return " ".join(w[:1].upper() + w[1:].lower() for w in re.sub(r"[^A-Za-z0-9&#.\-]", " ", x).split(" "))


def state_code(x):
    s = x.strip()
    low = s.lower()
    for k, v in (("massachusetts", "MA"), ("new hampshire", "NH"), ("rhode island", "RI")):
        if k in low:
            return v
    return s.upper()


def mailing(f):
    def e(v):
        return "" if v is None else v

    a1, a2 = title_words(e(f["Address"]).strip()), title_words(e(f["Address2"]).strip())
    street = a1 if a1 == a2 else ", ".join(x for x in (a1, a2) if x.strip() != "")
    csz = title_words(e(f["City"]).strip()) + ", " + state_code(e(f["State"])) + " " + e(f["ZIP"])[:5].strip()
    return street, csz


def class_roster(classes, class_students, students, families, contacts):
    def e(v):
        return "" if v is None else v

    directory = {(r[0], r[1]): r for r in family_directory(families, contacts)}
    fam_by_id = {(f["school_id"], f["ID"]): f for f in families}
    cls = {(c["school_id"], c["ID"]): c for c in classes}
    stu = {(s["school_id"], s["ID"]): s for s in students if s["details"] is not None}
    out: dict = {}
    for entry in class_students:
        k = cls.get((entry["school_id"], entry["classes_id"]))
        s = stu.get((entry["school_id"], entry["ID"].strip()))
        code = e(entry["Code"])
        fd = directory.get((entry["school_id"], code[:7]))
        if k is None or s is None or fd is None:
            continue
        f = fam_by_id[(entry["school_id"], fd[2])]
        d = s["details"]
        first, last = e(d["FirstName"]).strip(), e(d["LastName"]).strip()
        teacher = e(k["PrimaryTeacher"]).strip()
        tokens = teacher.split()
        t_first = tokens[0] if tokens else ""
        t_last = " ".join(tokens[1:]) if tokens else ""
        facility = (k["details"] or {}).get("Facility") if k["details"] else None
        room = e(facility.get("Name")).strip() if facility and facility.get("Name") is not None else ""
        nik = next((c for c in (s["custom_fields"] or []) if c["ID"] == "9255"), None)
        p1last, p2last = fd[4], fd[6]
        diff1 = last if last.lower() != e(p1last).strip().lower() else ""
        diff2 = last if e(p2last).strip() != "" and last.lower() != e(p2last).strip().lower() else ""
        street, csz = mailing(f)
        addr = first_part(e(d["FirstName"]), keep_dq=True) + "." + surname_part(e(d["LastName"]), umlauts=False) + STUDENT_DOMAIN
        row = (
            last, first, last + ", " + first, e(k["Name"]).replace("\\", "").strip(), room, t_last, t_first,
            t_last + ", " + t_first, addr, fd[1], code.strip(), shift(code.strip()),
            e(nik["Value"]) if nik else "", fd[4], fd[3], fd[6], fd[5], e(f["Name"]).strip(), diff1, diff2,
            fd[7], fd[8], fd[9], street, csz,
        )
        pick_last(out, (entry["school_id"], entry["classes_id"], entry["_pos"]), (0,), row)
    return [k + v[1] for k, v in out.items()]


def entity_records(responses):
    """(school_id, entity, parent_id, url, pos, field, value) with Python's json."""
    import json

    best: dict = {}
    for r in responses:
        if r["status"] in (200, 204):
            pick_last(best, r["url"], (r["fetched_at"], r["response_id"]), (r["response_id"],))
    chosen = {v[1][0] for v in best.values()}
    out = []
    for r in responses:
        if r["response_id"] not in chosen or r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if r["entity"] == "classes" and isinstance(body, dict) and "Period" in body:
            records = body["Period"]
        elif isinstance(body, list):
            records = body
        else:
            records = [body]
        for pos, rec in enumerate(records):
            for field, value in rec.items():
                if value is None:
                    text = None
                elif isinstance(value, bool):
                    text = "true" if value else "false"
                elif isinstance(value, str):
                    text = value
                else:
                    text = json.dumps(value)
                out.append((r["school_id"], r["entity"], r["parent_id"], r["url"], pos, field, text))
    return out


def csv_batch_ingest(files):
    import csv
    import io

    by_table: dict = {}
    for f in sorted(files, key=lambda f: f["path"]):
        if not (f["path"].startswith("sql/") and f["path"].endswith(".csv")):
            continue
        name = f["path"].rsplit("/", 1)[-1]
        m = re.match(r"[A-Za-z](?:[A-Za-z0-9_]*[A-Za-z])?", name)
        if m:
            by_table.setdefault(m.group(0), []).append(f)
    out = []
    for table, tfiles in by_table.items():
        for i, f in enumerate(tfiles):
            records = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
            header = [h.replace(" ", "") for h in records[0]]
            seen = set()
            for line_no, rec in enumerate(records[1:], start=1):
                values = tuple(v if v != "" else None for v in rec)
                if i == 0:
                    if values in seen:
                        continue
                    seen.add(values)
                for j, col in enumerate(header):
                    out.append((table, f["path"], line_no, col, values[j] if j < len(values) else None))
    return out


GRADES = {
    "Preschool": "Prekindergarten",
    "Kindergarten": "Kindergarten",
    **{f"{n}{s}": str(n) for n, s in ((1, "st"), (2, "nd"), (3, "rd"), (4, "th"), (5, "th"), (6, "th"), (7, "th"), (8, "th"))},
    "9th - DSD 1": "9",
    "10th - DSD 2 y1": "10",
    "11th - DSD 2 y2": "11",
    "10th (no DSD 2)": "12",
}


def parse_date(text):
    import datetime as dt

    if text is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def clever_students(students):
    out = []
    for s in students:
        d = s["details"]
        if d is None or d["Grade"] is None:
            continue
        out.append(
            (s["ID"], str(s["school_id"]), student_address(d["FirstName"], d["LastName"], None), d["ExtID"],
             parse_date(d["DOB"]), GRADES.get(d["Grade"], d["Grade"]), d["StateID"], d["Email"], d["FirstName"],
             d["LastName"], "", "", d["Code"])
        )
    return out


def clever_teachers(employees):
    out = []
    for e in employees:
        if e["Position"] in ("Teacher", "Substitute") and e["Active"] == 1 and e["Current"] == 1:
            t = staff_address(e["FirstName"], e["LastName"], e["Email1"], include_domain=False)
            out.append((e["ID"], str(e["school_id"]), t, t, e["Position"], e["LastName"], e["FirstName"], None))
    return out


def current_years(years):
    best: dict = {}
    for y in years:
        if y["Current"] == "1":
            cand = (y["_pos"],)
            if y["school_id"] not in best or cand < best[y["school_id"]][0]:
                best[y["school_id"]] = (cand, y)
    return {k: v[1] for k, v in best.items()}


def clever_sections(classes, years):
    import datetime as dt

    cur = current_years(years)
    out = []
    for c in classes:
        y = cur.get(c["school_id"])
        d = y["details"] if y else None
        s1 = parse_date(d["Q1"]["StartDate"]) if d and d["Q1"] else None
        s2 = parse_date(d["Q3"]["StartDate"]) if d and d["Q3"] else None
        term = c["TermLength"]
        start = s2 if term == "Second" else (s1 if term in ("First", "Full Year") else None)
        end = s2 - dt.timedelta(days=7) if term == "First" and s2 else None
        staff = c["PrimaryStaffID"]
        name = c["Name"] + "-" + c["Section"] if present(c["Section"]) else c["Name"]
        period = "Adlt" if c["Name"] in ("Beginner's Class", "Conversation Class German") else "GP"
        terms = {"First": "S1", "Second": "S2", "Full Year": "Year"}
        out.append(
            (c["ID"], str(c["school_id"]), "" if staff in (None, "", "0") else staff, name,
             terms.get(term, term), start, end, c["Name"], "Language", period, "Active")
        )
    return out


def contact_phones(contacts):
    fields = ("CellPhone", "WorkPhone", "HomePhone")
    numbers = {(c["school_id"], c["families_id"], c["ID"], field, c[field]) for c in contacts for field in fields if present(c[field])}
    return [(*number, e164(number[-1]), e164(number[-1]) is not None) for number in numbers]


def family_contact_problems(families, contacts):
    stats: dict = {}
    for c in contacts:
        key = (c["school_id"], c["families_id"])
        n_email, n_primary = stats.get(key, (0, 0))
        rel = "" if c["Relation"] is None else c["Relation"]
        prio = 1 if c["PrimaryParent"] == 1 else PRIORITY.get(rel, 100)
        usable = prio < 100 and c["Email"] is not None and "@" in c["Email"].strip()
        stats[key] = (n_email + usable, n_primary + (c["PrimaryParent"] == 1))
    out = []
    for f in families:
        n_email, n_primary = stats.get((f["school_id"], f["ID"]), (0, 0))
        for cond, problem in ((n_email == 0, "no_email"), (n_primary == 0, "no_primary_parent"), (n_primary > 2, "too_many_primary_parents")):
            if cond:
                out.append((f["school_id"], f["ID"], f["Code"], problem, n_primary))
    return out


def address_clashes(students):
    roster = set()
    for s in students:
        d = s["details"]
        if d is None or d["Grade"] is None:
            continue
        roster.add((s["school_id"], student_address(d["FirstName"], d["LastName"]), s["StudentCode"], d["LastName"], d["FirstName"]))
    by_upn: dict = {}
    for r in roster:
        if r[1] is None:
            continue
        upn = r[1].lower()
        if upn.endswith(STUDENT_DOMAIN):
            by_upn.setdefault(upn, []).append(r)
    out = []
    for upn, rows in by_upn.items():
        if len(rows) > 1:
            first = min(rows, key=lambda r: sk((r[2], r[3], r[4])))
            out.append((upn, len(rows), tuple(sorted({r[2] for r in rows})), first[2]))
    return out


def export_tables(files):
    """{(source_dir, kind): (header, rows)} of the first export per kind and folder."""
    import csv
    import io

    chosen: dict = {}
    for f in files:
        m = re.fullmatch(r"(exports/school_[^/]+/)([^/]+)", f["path"])
        if not m or not m.group(2).endswith(".csv"):
            continue
        for kind in ("schools", "teachers", "sections", "students", "enrollments"):
            if m.group(2).startswith(kind):
                key = (m.group(1), kind)
                if key not in chosen or m.group(2) < chosen[key][0]:
                    chosen[key] = (m.group(2), f["content"])
    out = {}
    for key, (_, content) in chosen.items():
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = records[0]
        rows = [dict(zip(header, [v if v != "" else None for v in r])) for r in records[1:]]
        out[key] = rows
    return out


def convert_teachers(files):
    out = []
    for (folder, kind), rows in export_tables(files).items():
        if kind != "teachers":
            continue
        for i, r in enumerate(rows, start=1):
            t = staff_address(r.get("First_name"), r.get("Last_name"), r.get("Teacher_email"))
            out.append((folder, i, r.get("Teacher_id"), r.get("School_id"), t, t, r.get("Title"), r.get("Last_name"), r.get("First_name")))
    return out


def convert_students(files):
    cols = ["Student_id", "School_id", "Student_number", "Dob", "Grade", "State_id", "Student_email", "First_name",
            "Last_name", "Middle_name", "Status"]
    out = set()
    for (folder, kind), rows in export_tables(files).items():
        if kind != "students":
            continue
        for r in rows:
            v = [r.get(c) for c in cols]
            out.add((folder, v[0], v[1], student_address(r.get("First_name"), r.get("Last_name")), *v[2:]))
    return list(out)


def convert_users(files):
    out = set()
    for (folder, kind), rows in export_tables(files).items():
        if kind != "students":
            continue
        for r in rows:
            if r.get("Contact_email") is None:
                continue
            name = r.get("Contact_name")
            if name is None:
                first = last = None
            else:
                parts = name.strip().split(" ")
                last = parts[-1]
                first = " ".join(parts[:-1]) if len(parts) > 1 else ""
            out.add((folder, r["Contact_email"], first, last, r.get("Contact_phone"), r.get("Contact_sis_id")))
    return list(out)


def convert_guardians(files):
    out = set()
    for (folder, kind), rows in export_tables(files).items():
        if kind == "students":
            for r in rows:
                if r.get("Contact_email") is not None:
                    out.add((folder, r.get("Student_id"), r["Contact_email"], guardian_role(r.get("Contact_relationship"))))
    return list(out)


KNOWN_RELATIONS = set(RELATIONSHIP) | {"Close Friend", "Colleague", "Not Defined", "Student"}


def unmapped_values(students, classes, contacts):
    out = set()
    for s in students:
        d = s["details"]
        if d is None or d["Grade"] is None:
            out.add((s["school_id"], "students", s["ID"], "grade_missing", None))
        elif d["Grade"] not in GRADES:
            out.add((s["school_id"], "students", s["ID"], "grade", d["Grade"]))
    for c in classes:
        if c["TermLength"] not in ("First", "Second", "Full Year"):
            out.add((c["school_id"], "classes", c["ID"], "term", c["TermLength"]))
        if c["details"] is None or c["details"]["Facility"] is None:
            out.add((c["school_id"], "classes", c["ID"], "room", None))
    for c in contacts:
        rel = c["Relation"].strip() if c["Relation"] is not None else None
        if rel and rel not in KNOWN_RELATIONS:
            out.add((c["school_id"], "family_contacts", c["ID"], "relation", c["Relation"]))
        if present(c["Email"]) and present(c["FirstName"]) and present(c["LastName"]):
            raw = next((c[k] for k in ("CellPhone", "WorkPhone", "HomePhone") if present(c[k])), None)
            if raw is not None and e164(raw) is None:
                out.add((c["school_id"], "family_contacts", c["ID"], "phone", raw))
    return list(out)


def family_student_mismatches(families, students):
    from collections import Counter

    listed = Counter()
    for f in families:
        for sid in f["student_ids"]:
            listed[(f["school_id"], f["ID"], sid)] += 1
    named = {(s["school_id"], s["ID"]): s["FamilyID"] for s in students}
    fams = {(f["school_id"], f["ID"]) for f in families}
    out = []
    keys = set(listed) | {(school, fam, sid) for (school, sid), fam in named.items() if fam is not None}
    for school, fam, sid in keys:
        if (school, fam) not in fams:
            continue
        n = listed.get((school, fam, sid), 0)
        known = (school, sid) in named
        points = known and named[(school, sid)] == fam
        if n == 0 and points:
            out.append((school, fam, sid, "not_listed", 0))
        if n and known and not points:
            out.append((school, fam, sid, "listed_elsewhere", n))
        if n and not known:
            out.append((school, fam, sid, "unknown_student", n))
        if n > 1:
            out.append((school, fam, sid, "listed_twice", n))
    return out


def class_listing_mismatches(student_classes, class_students):
    a = {(r["school_id"], r["students_id"], r["ID"]) for r in student_classes}
    b = {(r["school_id"], r["ID"].strip(), r["classes_id"]) for r in class_students}
    return [k + ("only_student_list",) for k in a - b] + [k + ("only_class_listing",) for k in b - a]


def school_merge(files, how):
    """Grades joined with fees per school on StudentCode, null matching null."""
    import csv
    import io

    tables: dict = {}
    for f in files:
        m = re.fullmatch(r"merge/school_([^/_]+)_(grades|fees)\.csv", f["path"])
        if not m:
            continue
        rows = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
        header = rows[0]
        recs = [dict(zip(header, [v if v != "" else None for v in r])) for r in rows[1:]]
        tables[(int(m.group(1)), m.group(2))] = recs
    out = []
    for (school, side), grades in tables.items():
        if side != "grades":
            continue
        fees = tables.get((school, "fees"), [])
        for g in grades:
            matches = [f for f in fees if f.get("StudentCode") == g.get("StudentCode")]
            for f in matches:
                out.append((school, g.get("StudentCode"), g.get("Grade"), g.get("LastName"), f.get("FeeStatus"),
                            float(f["Balance"]) if f.get("Balance") is not None else None))
            if not matches and how == "left":
                out.append((school, g.get("StudentCode"), g.get("Grade"), g.get("LastName"), None, None))
    return out


def attendance_status_counts(files):
    from collections import Counter

    rows = csv_batch_ingest(files)
    status = Counter()
    for table, path, line_no, col, value in rows:
        if table == "attendance" and col == "Status":
            status[value] += 1
    return list(status.items())


def convert_simple(files, kind, columns, extra_after=None):
    out = []
    for (folder, k), rows in export_tables(files).items():
        if k != kind:
            continue
        for i, r in enumerate(rows, start=1):
            values = [r.get(c) for c in columns]
            out.append((folder, i, *values, *(extra_after or [])))
    return out


def _cells(table_html):
    import html as h

    rows = re.findall(r"<tr>(.*?)</tr>", table_html, re.S)
    return [[h.unescape(c).strip() for c in re.findall(r"<t[dh][^>]*>(.*?)</t[dh]>", r, re.S)] for r in rows]


def _tables(doc):
    return re.findall(r"<table[^>]*>(.*?)</table>", doc, re.S)


def exam_final(files, school=None):
    names = {"First Name": "StudentFirstName", "Last Name": "StudentLastName", "ReadingRaw %ile": "Reading",
             "Listening and ViewingRaw %ile": "Listening_and_Viewing", "Total RawScore": "Points_out_of_100",
             "Percentile Total Group": "Percentile", "Award": "Award", "Level": "Level"}
    cols = ["StudentFirstName", "StudentLastName", "Listening_and_Viewing", "Reading", "Points_out_of_100",
            "Percentile", "Award", "Level"]
    out = []
    for f in files:
        if "/final/" not in f["path"] or not f["path"].endswith(".html"):
            continue
        tables = _tables(f["content"])
        if len(tables) < 3:
            continue
        grid = _cells(tables[2])
        header = [names.get(h) for h in grid[0]]
        if "Award" not in header or "Level" not in header:
            continue
        for i, row in enumerate(grid[1:], start=1):
            rec = {header[j]: (v if v != "" else None) for j, v in enumerate(row) if j < len(header) and header[j]}
            out.append((f["path"], i, *[rec.get(c) for c in cols], school))
    return out


def exam_raw(files, school=None):
    out = []
    for f in files:
        if "/raw/" not in f["path"] or not f["path"].endswith(".html"):
            continue
        tables = _tables(f["content"])
        if len(tables) < 8:
            continue
        grid = _cells(tables[7])
        heads = grid[1]

        def first(pred):
            return next((j for j, h in enumerate(heads) if pred(h)), None)

        points = first(lambda h: h.startswith("Points"))
        reading = first(lambda h: not h.startswith("Points") and "Reading" in h)
        listen = first(lambda h: not h.startswith("Points") and "Reading" not in h and "Listen" in h)
        student = first(lambda h: h == "Student")
        level = next((m.group(1) for h in heads for m in [re.match(r"\d{4} Level (\d) \w", h)] if m), "0")

        def cell(row, j):
            return row[j] if j is not None and j < len(row) else None

        def score(v):
            return v.split("/")[0] if v is not None and v.count("/") == 1 else "0"

        for i, row in enumerate(grid[2:], start=1):
            name = cell(row, student)
            parts = name.split(", ") if name is not None else [None]
            last = parts[0].strip() if parts[0] is not None else None
            first_name = parts[1].strip() if len(parts) > 1 else None
            out.append((f["path"], i, first_name, last, score(cell(row, listen)), score(cell(row, reading)),
                        cell(row, points), "na", " ", level, school))
    return out


def html_cells(files):
    """Cells of flat HTML tables (no nesting, no rowspan), colspan expanded."""
    import html as h

    out = []
    for f in files:
        if not f["path"].endswith(".html"):
            continue
        for t_no, table in enumerate(_tables(f["content"])):
            for r_no, row in enumerate(re.findall(r"<tr>(.*?)</tr>", table, re.S)):
                col = 0
                for tag, attrs, text in re.findall(r"<(t[dh])([^>]*)>(.*?)</t[dh]>", row, re.S):
                    span = re.search(r'colspan="?(\d+)', attrs)
                    for _ in range(int(span.group(1)) if span else 1):
                        out.append((f["path"], t_no, r_no, col, tag == "th", h.unescape(text).strip()))
                        col += 1
    return out
