"""One-request-at-a-time models of the change jobs, in plain Python.

Each model applies the requests of one kind in seq order against in-memory
rows, exactly as the per-request handlers do. The Spark jobs decide whole
batches set-wise; the tests check that both give the same tables.
"""

from __future__ import annotations

import copy
import os
import re

import pyarrow.parquet as pq

STATUSES = {"pendiente", "aceptado", "completado", "cancelado", "rechazado"}
EMAIL = re.compile(r"[^ \t\n\x0b\f\r@]+@[^ \t\n\x0b\f\r@]+\.[^ \t\n\x0b\f\r@]+")


def load(path: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def requests(path: str, kind: str, users: list[dict] | None = None) -> list[dict]:
    seen = {}
    for r in load(path, "requests"):
        if r["kind"] == kind:
            seen.setdefault(r["seq"], r)
    out = [seen[s] for s in sorted(seen)]
    if users is not None:
        blocked = {u["id"] for u in users if u["is_blocked"] is True}
        out = [r for r in out if r["actor_id"] is None or r["actor_id"] not in blocked]
    return out


def blank(v) -> bool:
    return v is None or v == ""


def set_blocked(path):
    users = load(path, "users")
    ids = {u["id"] for u in users}
    for r in requests(path, "set_blocked"):
        if r["user_id"] is None or r["block"] is None or r["user_id"] not in ids:
            continue
        for u in users:
            if u["id"] == r["user_id"]:
                u["is_blocked"] = r["block"]
    return users


def activate_users(path):
    users = load(path, "users")
    for r in requests(path, "activate"):
        for u in users:
            if r["email"] is not None and u["email"] == r["email"]:
                u["is_active"] = True
                u["email_verified"] = True
    return users


def register_users(path):
    users = load(path, "users")
    emails = {u["email"] for u in users}
    added = []
    for r in requests(path, "register"):
        if blank(r["name"]) or blank(r["phone"]) or blank(r["email"]) or r["email"] in emails:
            continue
        emails.add(r["email"])
        added.append(r)
    return users, added


def patch_profiles(path):
    users = load(path, "users")
    by_id = {u["id"]: u for u in users}
    for r in requests(path, "patch_profile", users):
        u = by_id.get(r["actor_id"])
        if u is None:
            continue
        checks = r["new_email"] is not None and r["new_email"] != u["email"]
        if checks:
            if not EMAIL.fullmatch(r["new_email"]):
                continue
            if any(o["email"] == r["new_email"] and o["id"] != u["id"] for o in users):
                continue
        for c in ("name", "phone", "photo"):
            if r[c] is not None:
                u[c] = r[c]
        if checks:
            u["email_verified"] = False
    return users


def change_emails(path):
    users = load(path, "users")
    by_id = {u["id"]: u for u in users}
    for r in requests(path, "change_email", users):
        u = by_id.get(r["actor_id"])
        e = r["new_email"]
        if u is None or blank(e) or e == u["email"] or any(o["email"] == e for o in users):
            continue
        u["email"] = e
        u["email_verified"] = True
    return users


def _owned(addresses, r):
    return [a for a in addresses if a["id"] == r["address_id"] and a["user_id"] == r["actor_id"]]


def add_addresses(path):
    users = load(path, "users")
    rows = load(path, "addresses")
    for r in requests(path, "add_address", users):
        if blank(r["title"]) or blank(r["address"]) or r["lat"] is None or r["lon"] is None:
            continue
        new = {"id": None, "user_id": r["actor_id"], "title": r["title"], "address": r["address"],
               "lat": r["lat"], "lon": r["lon"],
               "country": r["country"] if r["country"] is not None else "Venezuela",
               "is_primary": bool(r["is_primary"]) if r["is_primary"] is not None else False,
               "created_at": r["ts"]}
        if new["is_primary"]:
            for a in rows:
                if a["user_id"] == r["actor_id"]:
                    a["is_primary"] = False
        rows.append(new)
    return rows


def update_addresses(path):
    users = load(path, "users")
    rows = load(path, "addresses")
    for r in requests(path, "update_address", users):
        if blank(r["title"]) or blank(r["address"]) or r["lat"] is None or r["lon"] is None:
            continue
        hit = _owned(rows, r)
        if not hit:
            continue
        primary = r["is_primary"] is True
        if primary:
            for a in rows:
                if a["user_id"] == r["actor_id"]:
                    a["is_primary"] = False
        for a in hit:
            a.update(title=r["title"], address=r["address"], lat=r["lat"], lon=r["lon"],
                     country=r["country"] if not blank(r["country"]) else "Venezuela",
                     is_primary=primary)
    return rows


def set_primary_addresses(path):
    users = load(path, "users")
    rows = load(path, "addresses")
    for r in requests(path, "set_primary_address", users):
        if not _owned(rows, r):
            continue
        for a in rows:
            if a["user_id"] == r["actor_id"]:
                a["is_primary"] = a["id"] == r["address_id"]
    return rows


def delete_addresses(path):
    users = load(path, "users")
    rows = load(path, "addresses")
    for r in requests(path, "delete_address", users):
        hit = _owned(rows, r)
        if not hit or any(a["is_primary"] is True for a in hit):
            continue
        rows = [a for a in rows if a not in hit]
    return rows


def upsert_live_locations(path):
    users = load(path, "users")
    rows = load(path, "live_locations")
    for r in requests(path, "live_position", users):
        if r["lat"] is None or r["lon"] is None:
            continue
        acc = r["accuracy"] if r["accuracy"] not in (None, 0) else None
        hit = [x for x in rows if x["user_id"] == r["actor_id"]]
        if not hit:
            hit = [{"id": None, "user_id": r["actor_id"]}]
            rows.append(hit[0])
        for x in hit:
            x.update(lat=r["lat"], lon=r["lon"], accuracy=acc)
    return rows


def upsert_pro_locations(path):
    users = load(path, "users")
    pros = load(path, "professionals")
    state = {}
    for r in requests(path, "pro_position", users):
        if r["lat"] is None or r["lon"] is None:
            continue
        mine = [p["id"] for p in pros if p["user_id"] == r["actor_id"]]
        if not mine:
            continue
        pid = min(mine)
        state[pid] = {"professional_id": pid, "lat": r["lat"], "lon": r["lon"],
                      "is_active": r["is_active"] if r["is_active"] is not None else True,
                      "updated_at": r["ts"]}
    return list(state.values())


def add_favorites(path):
    users = load(path, "users")
    pros = {p["id"] for p in load(path, "professionals")}
    pairs = {(f["user_id"], f["professional_id"]) for f in load(path, "favorites")}
    added = []
    for r in requests(path, "add_favorite", users):
        pair = (r["actor_id"], r["professional_id"])
        if r["professional_id"] not in pros or pair in pairs:
            continue
        pairs.add(pair)
        added.append({"seq": r["seq"], "user_id": r["actor_id"], "professional_id": r["professional_id"],
                      "added_at": r["ts"]})
    return added


def remove_favorites(path):
    users = load(path, "users")
    rows = load(path, "favorites")
    for r in requests(path, "remove_favorite", users):
        hit = [f for f in rows if f["user_id"] == r["actor_id"] and f["professional_id"] == r["professional_id"]]
        if hit:
            rows = [f for f in rows if f not in hit]
    return rows


def favorite_changes(path):
    """Adds and removes of favorites interleaved in seq order."""
    users = load(path, "users")
    pros = {p["id"] for p in load(path, "professionals")}
    rows = load(path, "favorites")
    blocked = {u["id"] for u in users if u["is_blocked"] is True}
    seen = {}
    for r in load(path, "requests"):
        if r["kind"] in ("add_favorite", "remove_favorite"):
            seen.setdefault(r["seq"], r)
    for r in (seen[s] for s in sorted(seen)):
        if r["actor_id"] is not None and r["actor_id"] in blocked:
            continue
        pair = (r["actor_id"], r["professional_id"])
        hit = [f for f in rows if (f["user_id"], f["professional_id"]) == pair]
        if r["kind"] == "add_favorite":
            if r["professional_id"] not in pros or hit:
                continue
            rows.append({"id": None, "user_id": pair[0], "professional_id": pair[1], "added_at": r["ts"]})
        elif hit:
            rows = [f for f in rows if f not in hit]
    return rows


def booking_lifecycle(path):
    """Status changes, ratings and close-and-rate interleaved in seq order, with rating writers."""
    users = load(path, "users")
    pros = load(path, "professionals")
    pro_by_id = {p["id"]: p for p in pros}
    svcs = load(path, "services")
    by_id = {s["id"]: s for s in svcs}
    blocked = {u["id"] for u in users if u["is_blocked"] is True}
    seen = {}
    for r in load(path, "requests"):
        if r["kind"] in ("status_change", "rate_service", "close_and_rate"):
            seen.setdefault(r["seq"], r)
    for r in (seen[q] for q in sorted(seen)):
        if r["actor_id"] is not None and r["actor_id"] in blocked:
            continue
        s = by_id.get(r["service_id"])
        if r["kind"] == "status_change":
            st = r["status"]
            if st not in STATUSES or (st in ("cancelado", "rechazado") and blank(r["reason"])):
                continue
            if (st == "completado" and r["price"] is None) or s is None:
                continue
            if r["actor_id"] != s["client_id"] and r["actor_id"] != _pro_user(pros, s["professional_id"]):
                continue
            s["status"] = st
            if st in ("cancelado", "rechazado"):
                s.update(active=False, cancel_reason=r["reason"], finished_at=r["ts"])
            if st == "completado":
                s.update(total_price=r["price"], finished_at=r["ts"])
        elif r["kind"] == "rate_service":
            if _bad_rating(r["rating"]) or s is None or s["status"] != "completado" or s["client_id"] != r["actor_id"]:
                continue
            s.update(rating=r["rating"], rating_comment=r["comment"])
            p = pro_by_id.get(s["professional_id"])
            if p is not None:
                rated = [x["rating"] for x in svcs if x["professional_id"] == p["id"] and x["rating"] is not None]
                p["rating_avg"] = sum(rated) / len(rated) if rated else None
                p["rating_count"] = len(rated)
        else:
            if _bad_rating(r["service_rating"]) or _bad_rating(r["professional_rating"]) or s is None:
                continue
            if s["status"] != "completado" or s["active"] is not True or s["client_id"] != r["actor_id"]:
                continue
            p = pro_by_id.get(s["professional_id"])
            if p is None:
                continue
            s.update(rating=r["service_rating"], rating_comment=r["comment"], active=False, finished_at=r["ts"])
            a, n = p["rating_avg"] or 0.0, p["rating_count"] or 0
            p["rating_avg"], p["rating_count"] = (a * n + r["professional_rating"]) / (n + 1), n + 1
    return svcs, pros


def signups(path):
    """Registrations and confirmations interleaved in seq order."""
    users = load(path, "users")
    seen = {}
    for r in load(path, "requests"):
        if r["kind"] in ("register", "activate"):
            seen.setdefault(r["seq"], r)
    for r in (seen[q] for q in sorted(seen)):
        if r["kind"] == "register":
            if blank(r["name"]) or blank(r["phone"]) or blank(r["email"]):
                continue
            if any(u["email"] == r["email"] for u in users):
                continue
            users.append({"id": None, "name": r["name"], "phone": r["phone"], "email": r["email"],
                          "birth_date": r["birth_date"], "is_active": False, "email_verified": False})
        else:
            for u in users:
                if r["email"] is not None and u["email"] == r["email"]:
                    u["is_active"] = True
                    u["email_verified"] = True
    return users


def _pro_user(pros, pid):
    for p in pros:
        if p["id"] == pid:
            return p["user_id"]
    return None


def create_services(path):
    users = load(path, "users")
    pros = load(path, "professionals")
    addrs = load(path, "addresses")
    out = []
    for r in requests(path, "create_service", users):
        if (r["provider_user_id"] is None or r["service_date"] is None or blank(r["service_time"])
                or r["address_id"] is None):
            continue
        mine = [p["id"] for p in pros if p["user_id"] == r["provider_user_id"]]
        if not mine or not _owned(addrs, r):
            continue
        out.append({"seq": r["seq"], "client_id": r["actor_id"], "professional_id": min(mine),
                    "created_at": r["ts"], "service_date": r["service_date"],
                    "service_time": r["service_time"], "address_id": r["address_id"],
                    "notes": r["notes"], "status": "pendiente", "active": True, "total_price": None})
    return out


def apply_status_changes(path):
    users = load(path, "users")
    pros = load(path, "professionals")
    svcs = load(path, "services")
    by_id = {s["id"]: s for s in svcs}
    for r in requests(path, "status_change", users):
        st = r["status"]
        if st not in STATUSES:
            continue
        if st in ("cancelado", "rechazado") and blank(r["reason"]):
            continue
        if st == "completado" and r["price"] is None:
            continue
        s = by_id.get(r["service_id"])
        if s is None:
            continue
        if r["actor_id"] != s["client_id"] and r["actor_id"] != _pro_user(pros, s["professional_id"]):
            continue
        s["status"] = st
        if st in ("cancelado", "rechazado"):
            s.update(active=False, cancel_reason=r["reason"], finished_at=r["ts"])
        if st == "completado":
            s.update(total_price=r["price"], finished_at=r["ts"])
    return svcs


def _bad_rating(v) -> bool:
    return v is None or v < 1 or v > 5


def rate_services(path):
    users = load(path, "users")
    svcs = load(path, "services")
    by_id = {s["id"]: s for s in svcs}
    for r in requests(path, "rate_service", users):
        s = by_id.get(r["service_id"])
        if _bad_rating(r["rating"]) or s is None or s["status"] != "completado" or s["client_id"] != r["actor_id"]:
            continue
        s.update(rating=r["rating"], rating_comment=r["comment"])
    return svcs


def close_and_rate_services(path):
    users = load(path, "users")
    pros = load(path, "professionals")
    pro_ids = {p["id"] for p in pros}
    svcs = load(path, "services")
    by_id = {s["id"]: s for s in svcs}
    scores = []
    for r in requests(path, "close_and_rate", users):
        s = by_id.get(r["service_id"])
        if _bad_rating(r["service_rating"]) or _bad_rating(r["professional_rating"]) or s is None:
            continue
        if s["status"] != "completado" or s["active"] is not True:
            continue
        if s["client_id"] != r["actor_id"] or s["professional_id"] not in pro_ids:
            continue
        s.update(rating=r["service_rating"], rating_comment=r["comment"], active=False, finished_at=r["ts"])
        scores.append((s["professional_id"], r["professional_rating"]))
    return svcs, scores


def create_reviews(path):
    users = load(path, "users")
    pros = load(path, "professionals")
    svcs = load(path, "services")
    pairs = {(v["user_id"], v["professional_id"]) for v in load(path, "reviews")}
    out = []
    for r in requests(path, "create_review", users):
        if r["provider_user_id"] is None or _bad_rating(r["rating"]):
            continue
        mine = [p["id"] for p in pros if p["user_id"] == r["provider_user_id"]]
        if not mine:
            continue
        pid = min(mine)
        if (r["actor_id"], pid) in pairs:
            continue
        if r["service_id"] is not None:
            ok = any(s["id"] == r["service_id"] and (s["client_id"] == r["actor_id"]
                     or _pro_user(pros, s["professional_id"]) == r["actor_id"]) for s in svcs)
            if not ok:
                continue
        pairs.add((r["actor_id"], pid))
        out.append({"seq": r["seq"], "professional_id": pid, "user_id": r["actor_id"],
                    "service_id": r["service_id"], "rating": r["rating"], "comment": r["comment"],
                    "created_at": r["ts"]})
    return out


def respond_to_reviews(path):
    pros = load(path, "professionals")
    rows = load(path, "reviews")
    by_id = {v["id"]: v for v in rows}
    for r in requests(path, "respond_review"):
        if r["response"] is None or r["response"].strip(" ") == "":
            continue
        v = by_id.get(r["review_id"])
        if v is None or _pro_user(pros, v["professional_id"]) != r["actor_id"] or r["actor_id"] is None:
            continue
        v.update(response=r["response"], responded_at=r["ts"])
    return rows


def verify_professionals(path):
    users = load(path, "users")
    pros = load(path, "professionals")
    verified_users = set()
    for r in requests(path, "verify_professional", users):
        if blank(r["id_photo"]) or blank(r["selfie_photo"]):
            continue
        mine = [p for p in pros if p["user_id"] == r["actor_id"]]
        if not mine or any(p["is_verified"] is True for p in mine):
            continue
        for p in mine:
            p.update(id_photo=r["id_photo"], selfie_photo=r["selfie_photo"], is_verified=True,
                     verified_at=r["ts"])
        verified_users.add(r["actor_id"])
    return pros, verified_users


def fresh(rows):
    return copy.deepcopy(rows)
