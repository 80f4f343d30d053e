"""Output schemas, in Spark/DuckDB DDL, for jobs tested against pure-Python references."""

_PROFILE_SCHEMA = """company_name string, ticker string, profile string, industry string, address1 string,
    address2 string, country string, phone string, website string"""
_DIRECTORY_SCHEMA = """company_name string, ticker string, profile string, industry string,
    address1 string, address2 string, address3 string, country string, phone_prefix string,
    phone string, website string"""
_RATING_SCHEMA = """company_name string, esg_score double, percentile_text string, risk_level string,
    environment_score double, social_score double, governance_score double"""
_AMOUNT_SCHEMA = "company_name string, airport string, category string, month_start date, amount double"
