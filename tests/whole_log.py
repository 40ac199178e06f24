"""A model that applies the whole request log to in-memory tables, one request at a time."""

from __future__ import annotations

from marketlens.operators.requests import ANONYMOUS_KINDS, REQUIRED_ARGUMENTS
from tests.sequential import EMAIL, STATUSES, blank, load

TABLES = ("users", "professionals", "pro_skills", "pro_payment_methods", "live_locations", "pro_locations",
          "addresses", "services", "reviews", "favorites")
METHODS = {"efectivo", "transferencia", "tarjeta", "paypal"}


def bad(v):
    return v is None or not 1 <= v <= 5


class Marketplace:
    def __init__(self, tables, catalog):
        self.t = tables
        self.catalog = {(c["kind"], c["id"]): c["name"] for c in catalog}
        self.highest = {n: max((r["id"] for r in rows), default=0) for n, rows in tables.items() if n != "pro_locations"}

    def one(self, table, **values):
        return next((r for r in self.t[table] if all(r[k] == v for k, v in values.items())), None)

    def add(self, table, **values):
        self.highest[table] += 1
        self.t[table].append({"id": self.highest[table], **values})
        return self.highest[table]

    def apply(self, r):
        """Apply one request; False when it is rejected."""
        kind = r["kind"]
        if kind not in ANONYMOUS_KINDS and r["actor_id"] is None:
            return False
        if any(r[a] is None for a in REQUIRED_ARGUMENTS.get(kind, ())):
            return False
        if kind not in ("register", "activate", "set_blocked", "respond_review", "score"):
            caller = self.one("users", id=r["actor_id"])
            if caller and caller["is_blocked"]:
                return False
        return getattr(self, kind)(r) is not False

    def register(self, r):
        if blank(r["name"]) or blank(r["phone"]) or blank(r["email"]) or self.one("users", email=r["email"]):
            return False
        self.add("users", **{k: r[k] for k in ("name", "phone", "email", "birth_date")}, registered_at=r["ts"],
                 is_active=False, is_professional=False, is_verified=False, email_verified=False, is_blocked=False)

    def activate(self, r):
        u = self.one("users", email=r["email"])
        if not u:
            return False
        u.update(is_active=True, email_verified=True)

    def set_blocked(self, r):
        u = self.one("users", id=r["user_id"])
        if not u:
            return False
        u["is_blocked"] = r["block"]

    def patch_profile(self, r):
        u = self.one("users", id=r["actor_id"])
        if not u:
            return False
        if r["new_email"] is not None and r["new_email"] != u["email"]:
            if not EMAIL.fullmatch(r["new_email"]) or self.one("users", email=r["new_email"]):
                return False
            u["email_verified"] = False
        u.update({k: r[k] for k in ("name", "phone", "photo") if r[k] is not None})

    def change_email(self, r):
        u = self.one("users", id=r["actor_id"])
        if not u or blank(r["new_email"]) or self.one("users", email=r["new_email"]):
            return False
        u.update(email=r["new_email"], email_verified=True)

    def onboard(self, r):
        u = self.one("users", id=r["actor_id"])
        if (u and u["is_professional"]) or self.one("professionals", user_id=r["actor_id"]):
            return False
        sent = ("description", "experience", "hourly_rate", "service_radius", "availability")
        if not all(r[k] for k in (*sent, "payment_methods", "trades", "specialties")):
            return False
        methods = [m.lower() for m in r["payment_methods"]]
        if not set(methods) <= METHODS:
            return False
        skills = []
        for kind, names in (("trade", r["trades"]), ("specialty", r["specialties"])):
            found = sorted(i for (k, i), name in self.catalog.items() if k == kind and name in names)
            if len(found) != len(names):
                return False
            skills += [(kind, i) for i in found]
        pid = self.add("professionals", user_id=r["actor_id"], education=r["education"], certifications=r["certifications"],
                       rating_avg=0.0, rating_count=0, is_verified=False, **{k: r[k] for k in sent})
        for m in methods:
            self.add("pro_payment_methods", professional_id=pid, method=m)
        for kind, i in skills:
            self.add("pro_skills", professional_id=pid, kind=kind, catalog_id=i)
        if u:
            u.update(is_professional=True, professional_id=pid)

    def verify_professional(self, r):
        p = self.one("professionals", user_id=r["actor_id"])
        if blank(r["id_photo"]) or blank(r["selfie_photo"]) or not p or p["is_verified"]:
            return False
        p.update(id_photo=r["id_photo"], selfie_photo=r["selfie_photo"], is_verified=True, verified_at=r["ts"])
        if u := self.one("users", id=r["actor_id"]):
            u["is_verified"] = True

    def live_position(self, r):
        rows = [x for x in self.t["live_locations"] if x["user_id"] == r["actor_id"]]
        if not rows:
            self.add("live_locations", user_id=r["actor_id"])
            rows = self.t["live_locations"][-1:]
        for x in rows:
            x.update(lat=r["lat"], lon=r["lon"], accuracy=r["accuracy"] or None)

    def pro_position(self, r):
        p = self.one("professionals", user_id=r["actor_id"])
        if not p:
            return False
        row = self.one("pro_locations", professional_id=p["id"])
        if not row:
            row = {"professional_id": p["id"]}
            self.t["pro_locations"].append(row)
        row.update(lat=r["lat"], lon=r["lon"], is_active=r["is_active"] is not False, updated_at=r["ts"])

    def _demote(self, user):
        for a in self.t["addresses"]:
            if a["user_id"] == user:
                a["is_primary"] = False

    def add_address(self, r):
        if blank(r["title"]) or blank(r["address"]):
            return False
        if r["is_primary"]:
            self._demote(r["actor_id"])
        self.add("addresses", user_id=r["actor_id"], country="Venezuela" if r["country"] is None else r["country"],
                 is_primary=bool(r["is_primary"]), created_at=r["ts"], **{k: r[k] for k in ("title", "address", "lat", "lon")})

    def update_address(self, r):
        a = self.one("addresses", id=r["address_id"], user_id=r["actor_id"])
        if blank(r["title"]) or blank(r["address"]) or not a:
            return False
        if r["is_primary"]:
            self._demote(r["actor_id"])
        a.update(country=r["country"] or "Venezuela", is_primary=bool(r["is_primary"]),
                 **{k: r[k] for k in ("title", "address", "lat", "lon")})

    def set_primary_address(self, r):
        a = self.one("addresses", id=r["address_id"], user_id=r["actor_id"])
        if not a:
            return False
        self._demote(r["actor_id"])
        a["is_primary"] = True

    def delete_address(self, r):
        a = self.one("addresses", id=r["address_id"], user_id=r["actor_id"])
        if not a or a["is_primary"]:
            return False
        self.t["addresses"].remove(a)

    def add_favorite(self, r):
        pair = {"user_id": r["actor_id"], "professional_id": r["professional_id"]}
        if not self.one("professionals", id=r["professional_id"]) or self.one("favorites", **pair):
            return False
        self.add("favorites", **pair, added_at=r["ts"])

    def remove_favorite(self, r):
        f = self.one("favorites", user_id=r["actor_id"], professional_id=r["professional_id"])
        if not f:
            return False
        self.t["favorites"].remove(f)

    def create_service(self, r):
        p = self.one("professionals", user_id=r["provider_user_id"])
        if blank(r["service_time"]) or not p or not self.one("addresses", id=r["address_id"], user_id=r["actor_id"]):
            return False
        self.add("services", client_id=r["actor_id"], professional_id=p["id"], created_at=r["ts"], status="pendiente",
                 active=True, rating=None, **{k: r[k] for k in ("service_date", "service_time", "address_id", "notes")})

    def _is_party(self, s, user):
        p = self.one("professionals", id=s["professional_id"])
        return s["client_id"] == user or (p is not None and p["user_id"] == user)

    def status_change(self, r):
        status, s = r["status"], self.one("services", id=r["service_id"])
        closing = status in ("cancelado", "rechazado")
        if (status not in STATUSES or (closing and blank(r["reason"])) or (status == "completado" and r["price"] is None)
                or not s or not self._is_party(s, r["actor_id"])):
            return False
        s["status"] = status
        if closing:
            s.update(active=False, cancel_reason=r["reason"], finished_at=r["ts"])
        if status == "completado":
            s.update(total_price=r["price"], finished_at=r["ts"])

    def _refresh(self, pid, table):
        ratings = [x["rating"] for x in self.t[table] if x["professional_id"] == pid and x["rating"] is not None]
        if p := self.one("professionals", id=pid):
            p.update(rating_avg=sum(ratings) / len(ratings) if ratings else None, rating_count=len(ratings))

    def rate_service(self, r):
        s = self.one("services", id=r["service_id"])
        if bad(r["rating"]) or not s or s["status"] != "completado" or s["client_id"] != r["actor_id"]:
            return False
        s.update(rating=r["rating"], rating_comment=r["comment"])
        self._refresh(s["professional_id"], "services")

    def _merge(self, p, score):
        n = p["rating_count"] or 0
        p.update(rating_avg=((p["rating_avg"] or 0) * n + score) / (n + 1), rating_count=n + 1)

    def close_and_rate(self, r):
        s = self.one("services", id=r["service_id"])
        if bad(r["service_rating"]) or bad(r["professional_rating"]) or not s or s["client_id"] != r["actor_id"]:
            return False
        p = self.one("professionals", id=s["professional_id"])
        if s["status"] != "completado" or not s["active"] or not p:
            return False
        s.update(rating=r["service_rating"], rating_comment=r["comment"], active=False, finished_at=r["ts"])
        self._merge(p, r["professional_rating"])

    def score(self, r):
        p = self.one("professionals", id=r["professional_id"])
        if not p or r["score"] is None:
            return False
        self._merge(p, r["score"])

    def create_review(self, r):
        p = self.one("professionals", user_id=r["provider_user_id"])
        if bad(r["rating"]) or not p or self.one("reviews", user_id=r["actor_id"], professional_id=p["id"]):
            return False
        if r["service_id"] is not None:
            s = self.one("services", id=r["service_id"])
            if not s or not self._is_party(s, r["actor_id"]):
                return False
        self.add("reviews", professional_id=p["id"], user_id=r["actor_id"], created_at=r["ts"],
                 **{k: r[k] for k in ("service_id", "rating", "comment")})
        self._refresh(p["id"], "reviews")

    def respond_review(self, r):
        v = self.one("reviews", id=r["review_id"])
        p = v and self.one("professionals", id=v["professional_id"])
        if blank((r["response"] or "").strip(" ")) or not p or p["user_id"] != r["actor_id"]:
            return False
        v.update(response=r["response"], responded_at=r["ts"])


def after_log(path):
    """All tables after the log in ``path``, and the seqs of rejected requests."""
    market = Marketplace({name: load(path, name) for name in TABLES}, load(path, "catalog"))
    log = {r["seq"]: r for r in load(path, "requests")}
    rejected = {seq for seq in sorted(log) if hasattr(Marketplace, log[seq]["kind"] or "") and not market.apply(log[seq])}
    return market, rejected


def comparable_rows(rows, columns=None):
    """Rows of a DataFrame or of the model as sorted tuples, floats rounded."""
    if columns is None:
        rows, columns = [r.asDict() for r in rows.collect()], rows.columns
    return sorted((tuple(round(v, 9) if isinstance(v := r.get(c), float) else v for c in columns) for r in rows), key=repr)
