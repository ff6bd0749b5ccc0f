"""Predictive models for court records: risks, durations, missing codes and approvals."""
