"""University domain: students, teachers, departments and subjects."""
