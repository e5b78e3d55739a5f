"""Appointments, agendas, attendance and waiting times."""
