"""Predictive models for temperature breach risk, delivery delay and demand."""
