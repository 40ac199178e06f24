"""The API request log: de-duplication, validity, blocking and per-request answers.

Every change job reads its input from the request log. A request may be
redelivered (the same ``seq`` again, identical in every column); all jobs count
it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables

# The documented request kinds.
KINDS = (
    "register", "activate", "patch_profile", "change_email", "set_blocked", "signup_check",
    "onboard", "verify_professional", "live_position", "pro_position", "add_address",
    "update_address", "set_primary_address", "delete_address", "add_favorite",
    "remove_favorite", "check_favorite", "create_service", "status_change", "rate_service",
    "close_and_rate", "create_review", "respond_review", "score", "upload", "login",
    "view_service",
)

# Kinds sent without a caller.
ANONYMOUS_KINDS = ("register", "activate", "login", "upload")

# Arguments each kind always needs.
REQUIRED_ARGUMENTS = {
    "register": ("name", "phone", "email"),
    "activate": ("email",),
    "login": ("email",),
    "change_email": ("new_email",),
    "set_blocked": ("user_id", "block"),
    "live_position": ("lat", "lon"),
    "pro_position": ("lat", "lon"),
    "add_address": ("title", "address", "lat", "lon"),
    "update_address": ("title", "address", "lat", "lon", "address_id"),
    "set_primary_address": ("address_id",),
    "delete_address": ("address_id",),
    "add_favorite": ("professional_id",),
    "remove_favorite": ("professional_id",),
    "check_favorite": ("professional_id",),
    "score": ("professional_id",),
    "create_service": ("provider_user_id", "service_date", "service_time", "address_id"),
    "status_change": ("service_id",),
    "rate_service": ("service_id",),
    "close_and_rate": ("service_id",),
    "view_service": ("service_id",),
    "respond_review": ("review_id",),
    "upload": ("path", "upload_kind"),
}


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq; redelivered copies are identical, so any one is kept."""
    return requests.dropDuplicates(["seq"])


def requests_of(t: Tables, kind: str) -> DataFrame:
    """De-duplicated requests of one kind (the kind filter reaches the Parquet scan)."""
    return distinct_requests(t.requests.where(F.col("kind") == F.lit(kind)))


def blocked_user_ids(users: DataFrame) -> DataFrame:
    """Ids with a true block flag (any copy of a repeated id blocks)."""
    return users.where(F.col("is_blocked")).select(F.col("id").alias("_blocked_id")).distinct()


def drop_blocked(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose caller is not a blocked user. Unknown and NULL callers stay."""
    b = blocked_user_ids(users)
    return requests.join(b, requests.actor_id == b._blocked_id, "left_anti")


def blocked_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The complement of ``drop_blocked``: requests from blocked callers, with reason."""
    b = blocked_user_ids(users)
    return (requests.join(b, requests.actor_id == b._blocked_id, "left_semi")
            .withColumn("reason", F.lit("blocked")))


def request_validity(kind: Column, actor: Column, arg) -> Column:
    """True when the kind is known, the caller present when needed and required arguments set."""
    known = kind.isin(*KINDS)
    needs_actor = ~kind.isin(*ANONYMOUS_KINDS)
    ok = known & ~(needs_actor & actor.isNull())
    missing = F.lit(False)
    for k, cols in REQUIRED_ARGUMENTS.items():
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | arg(c).isNull()
        missing = F.when(kind == F.lit(k), any_null).otherwise(missing)
    return ok & ~missing


def clean_request_log(t: Tables) -> DataFrame:
    """One row per request with a ``valid`` flag."""
    r = distinct_requests(t.requests)
    return r.select("seq", "ts", "actor_id", "kind",
                    F.coalesce(request_validity(F.col("kind"), F.col("actor_id"), F.col),
                               F.lit(False)).alias("valid"))


def login_eligibility(t: Tables) -> DataFrame:
    """Label each login attempt unknown_email, blocked or eligible (is_active is not checked)."""
    r = requests_of(t, "login").select("seq", "email")
    u = t.users.select(F.col("email").alias("_email"), F.col("id").alias("user_id"), "is_blocked")
    j = r.join(u, r.email == u._email, "left")
    outcome = (F.when(F.col("user_id").isNull(), "unknown_email")
               .when(F.col("is_blocked"), "blocked").otherwise("eligible"))
    return j.select("seq", "email", "user_id", outcome.alias("outcome"))


def signup_eligibility(t: Tables) -> DataFrame:
    """Check professional sign-up requests without changing anything."""
    r = drop_blocked(requests_of(t, "signup_check"), t.users).select("seq", "actor_id", "trades")
    users = t.users.select(F.col("id").alias("_uid")).distinct()
    pros = t.professionals.select(F.col("user_id").alias("_puid")).distinct()
    j = (r.join(users, r.actor_id == users._uid, "left")
         .join(pros, r.actor_id == pros._puid, "left"))
    outcome = (F.when(F.col("trades").isNull() | (F.size("trades") == 0), "no_trades")
               .when(F.col("_uid").isNull(), "unknown_user")
               .when(F.col("_puid").isNotNull(), "already_professional")
               .otherwise("eligible"))
    return j.select("seq", "actor_id", outcome.alias("outcome"))


def resolve_provider_keys(df: DataFrame, professionals: DataFrame) -> DataFrame:
    """Add ``professional_id`` (the profile of ``provider_user_id``) and ``matched``."""
    p = professionals.select(F.col("user_id").alias("_puser"), F.col("id").alias("_resolved"))
    base = df.drop("professional_id") if "professional_id" in df.columns else df
    j = base.join(p, base.provider_user_id == p._puser, "left")
    return (j.withColumn("professional_id", F.col("_resolved"))
            .withColumn("matched", F.col("_resolved").isNotNull())
            .drop("_puser", "_resolved"))


def resolved_provider_requests(t: Tables) -> DataFrame:
    r = distinct_requests(t.requests.where(F.col("kind").isin("create_service", "create_review")))
    return resolve_provider_keys(r.select("seq", "kind", "provider_user_id"), t.professionals).select(
        "seq", "kind", "provider_user_id", "professional_id", "matched")


# Accepted MIME types per upload purpose.
PROFILE_IMAGE_TYPES = ("image/jpeg", "image/jpg", "image/png", "image/gif", "image/webp")
KYC_IMAGE_TYPES = PROFILE_IMAGE_TYPES + (
    "image/svg+xml", "image/bmp", "image/tiff", "image/x-icon", "image/vnd.microsoft.icon")
MAX_UPLOAD_BYTES = 5 * 1024 * 1024


def validate_uploads(t: Tables) -> DataFrame:
    """Accept or reject each upload record by type, purpose and the 5 MiB limit."""
    r = requests_of(t, "upload")
    kind = F.col("upload_kind")
    mime = F.col("mime_type")
    type_ok = (F.when(kind == "profile", mime.isin(*PROFILE_IMAGE_TYPES))
               .when(kind == "kyc", mime.isin(*KYC_IMAGE_TYPES)).otherwise(F.lit(False)))
    size_ok = F.col("size_bytes") <= F.lit(MAX_UPLOAD_BYTES)
    return r.select("seq", "path", "upload_kind", "mime_type", "size_bytes",
                    F.coalesce(type_ok & size_ok, F.lit(False)).alias("accepted"))


def check_favorites(t: Tables) -> DataFrame:
    """For each favorite check: is (caller, professional) a stored favorite?"""
    r = requests_of(t, "check_favorite").select("seq", F.col("actor_id").alias("user_id"),
                                                "professional_id")
    f = t.favorites.select(F.col("user_id").alias("_fu"), F.col("professional_id").alias("_fp"),
                           F.lit(True).alias("_hit")).distinct()
    j = r.join(f, (r.user_id == f._fu) & (r.professional_id == f._fp), "left")
    return j.select("seq", "user_id", "professional_id",
                    F.coalesce("_hit", F.lit(False)).alias("is_favorite"))


_DISTINCT = "(SELECT DISTINCT ON (seq) * FROM requests ORDER BY seq)"


def _of(kind: str) -> str:
    return f"(SELECT * FROM {_DISTINCT} WHERE kind = '{kind}')"


DROP_BLOCKED_SQL = f"""
SELECT seq, actor_id, kind FROM {_DISTINCT} r
WHERE actor_id IS NULL OR actor_id NOT IN (SELECT id FROM users WHERE is_blocked)
"""

LOGIN_ELIGIBILITY_SQL = f"""
SELECT r.seq, r.email, u.id AS user_id,
       CASE WHEN u.id IS NULL THEN 'unknown_email' WHEN u.is_blocked THEN 'blocked'
            ELSE 'eligible' END AS outcome
FROM {_of('login')} r LEFT JOIN users u ON u.email = r.email
"""

SIGNUP_ELIGIBILITY_SQL = f"""
SELECT r.seq, r.actor_id,
       CASE WHEN r.trades IS NULL OR len(r.trades) = 0 THEN 'no_trades'
            WHEN r.actor_id NOT IN (SELECT id FROM users) OR r.actor_id IS NULL THEN 'unknown_user'
            WHEN r.actor_id IN (SELECT user_id FROM professionals) THEN 'already_professional'
            ELSE 'eligible' END AS outcome
FROM {_of('signup_check')} r
WHERE r.actor_id IS NULL OR r.actor_id NOT IN (SELECT id FROM users WHERE is_blocked)
"""

RESOLVE_PROVIDER_KEYS_SQL = f"""
SELECT r.seq, r.kind, r.provider_user_id, p.id AS professional_id, p.id IS NOT NULL AS matched
FROM {_DISTINCT} r LEFT JOIN professionals p ON p.user_id = r.provider_user_id
WHERE r.kind IN ('create_service', 'create_review')
"""

VALIDATE_UPLOADS_SQL = f"""
SELECT seq, path, upload_kind, mime_type, size_bytes,
       coalesce(size_bytes <= 5242880 AND (
         (upload_kind = 'profile' AND mime_type IN ('image/jpeg','image/jpg','image/png','image/gif','image/webp'))
         OR (upload_kind = 'kyc' AND mime_type IN ('image/jpeg','image/jpg','image/png','image/gif',
             'image/webp','image/svg+xml','image/bmp','image/tiff','image/x-icon',
             'image/vnd.microsoft.icon'))), false) AS accepted
FROM {_of('upload')}
"""

CHECK_FAVORITES_SQL = f"""
SELECT r.seq, r.actor_id AS user_id, r.professional_id,
       EXISTS (SELECT 1 FROM favorites f WHERE f.user_id = r.actor_id
               AND f.professional_id = r.professional_id) AS is_favorite
FROM {_of('check_favorite')} r
"""

CLEAN_REQUEST_LOG_SQL = f"""
SELECT seq, ts, actor_id, kind,
  coalesce(kind IN ({', '.join(repr(k) for k in KINDS)})
   AND NOT (kind NOT IN ('register','activate','login','upload') AND actor_id IS NULL)
   AND NOT CASE kind
""" + "\n".join(
    f"     WHEN '{k}' THEN " + " OR ".join(f"{c} IS NULL" for c in cols)
    for k, cols in REQUIRED_ARGUMENTS.items()) + f"""
     ELSE false END, false) AS valid
FROM {_DISTINCT}
"""
