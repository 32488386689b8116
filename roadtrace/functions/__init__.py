"""Column expressions shared by the operators: time parsing, geodesy, JSON and NMEA checks."""
