from marketlens.operators import directory as d
from marketlens.plans import reads
from tests.oracle import check_against_sql


def test_professional_directory_matches_sql(spark, sf001):
    n = check_against_sql(reads.professional_directory(spark, sf001), d.PROFESSIONAL_DIRECTORY_SQL, sf001)
    assert n > 0


def test_directory_by_trade_matches_sql(spark, sf001):
    check_against_sql(reads.directory_by_trade(spark, sf001), d.DIRECTORY_BY_TRADE_SQL, sf001)


def test_directory_by_payment_matches_sql(spark, sf001):
    check_against_sql(reads.directory_by_payment(spark, sf001), d.DIRECTORY_BY_PAYMENT_SQL, sf001)


def test_professionals_by_user_matches_sql(spark, sf001):
    check_against_sql(reads.professionals_by_user(spark, sf001), d.PROFESSIONALS_BY_USER_SQL, sf001)


def test_professional_profiles_matches_sql(spark, sf001):
    check_against_sql(reads.professional_profiles(spark, sf001), d.PROFESSIONAL_PROFILES_SQL, sf001)


def test_directory_on_odd_rows(spark, odd):
    check_against_sql(reads.professional_directory(spark, odd), d.PROFESSIONAL_DIRECTORY_SQL, odd)
