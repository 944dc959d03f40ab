"""End-to-end jobs over mails, reports, users and rides."""
