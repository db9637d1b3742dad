"""DataFrame-to-DataFrame operators over keyed logs."""
