"""Typed readers and writers of the account and login-log tables."""

from gatelog.sources.tables import (
    read_account_changes,
    read_accounts,
    read_delete_requests,
    read_log_store,
    read_login_attempts,
    read_login_logs,
    read_signups,
    read_table,
    read_token_redemptions,
    stream_table,
    table_path,
    write_log_store,
    write_snapshot,
)
