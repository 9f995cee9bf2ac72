"""Tests for settings files and database settings. Hosts and credentials are dummy values."""

import json
from pathlib import Path

import pytest
from tillroll.operators.summaries import DAILY_SALES
from tillroll.sources.database import Database

PATHS = {"paths": {"input": {"raw_data": "in"}, "output": {"processed_data": "out"}}}
ENVIRONMENT = {
    "POSTGRES_HOST": "db.example.com",
    "POSTGRES_PORT": "6543",
    "POSTGRES_DB": "shop",
    "POSTGRES_USER": "loader",
    "POSTGRES_PASSWORD": "made-up-password",
}


def test_jdbc_url_overrides_postgres_settings():
    url = "jdbc:mysql://db.example.com/shop"
    assert (
        Database.from_environment(ENVIRONMENT | {"TILLROLL_JDBC_URL": url}).url == url
    )


def test_jdbc_driver_class_is_set_so_added_jars_are_found():
    postgres_env = {"POSTGRES_HOST": "db.example", "POSTGRES_DB": "sales"}
    assert Database.from_environment(postgres_env).driver == "org.postgresql.Driver"
    custom_env = {
        "TILLROLL_JDBC_URL": "jdbc:other:sales",
        "TILLROLL_JDBC_DRIVER": "org.example.Other",
    }
    assert Database.from_environment(custom_env).driver == "org.example.Other"
