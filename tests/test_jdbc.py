"""Database connection settings: credentials come from the environment, never from code."""

from tidepool.sources.jdbc import Database


def test_credentials_come_from_named_environment_variables(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("SHOWS_DB_USER", "reader")
    monkeypatch.setenv("SHOWS_DB_PASSWORD", "not-a-real-password")
    db = Database(url="jdbc:mysql://db.example/shows", user_env="SHOWS_DB_USER", password_env="SHOWS_DB_PASSWORD",
                  driver="com.mysql.cj.jdbc.Driver")
    assert db.properties() == {"user": "reader", "password": "not-a-real-password", "driver": "com.mysql.cj.jdbc.Driver"}


def test_missing_credentials_are_left_out(monkeypatch):
    monkeypatch.delenv("DB_USER", raising=False)
    monkeypatch.delenv("DB_PASSWORD", raising=False)
    assert Database(url="jdbc:derby:memory:x").properties() == {}
