"""Views, reports and checks over the log, the landed blocks and the properties."""
