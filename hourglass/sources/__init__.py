from hourglass.sources.tables import Tables, as_tables, pin_utc

__all__ = ["Tables", "as_tables", "pin_utc"]
