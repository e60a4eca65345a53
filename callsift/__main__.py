from callsift.cli import main

main()
